-- The day-by-day totals end equal to one full aggregation.
SELECT uid, round(sum(price), 2) AS total, count(uid) AS n FROM txn_history GROUP BY uid
