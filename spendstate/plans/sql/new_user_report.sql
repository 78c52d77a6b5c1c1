-- Users first seen in the stream without a seed.
SELECT uid, min(publish_time) AS first_seen, sum(price) AS total, count(*) AS cnt
FROM accepted_messages WHERE uid NOT IN (SELECT uid FROM archive_seed) GROUP BY uid
