-- Seed per non-null uid of the archive: rounded spend (0.0 without prices) and row count.
archive_seed AS (
  SELECT uid, coalesce(round(sum(price), 2), 0.0) AS total, count(*) AS cnt
  FROM txn_history WHERE uid IS NOT NULL GROUP BY uid
)
