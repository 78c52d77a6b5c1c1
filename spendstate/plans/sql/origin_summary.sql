-- Updates and users per origin.
SELECT origin, count(*) AS updates, count(DISTINCT uid) AS users FROM running_state GROUP BY origin
