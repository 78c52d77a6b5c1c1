-- Spend per month of first transaction and months since.
, bought AS (
  SELECT uid, coalesce(price, 0.0) AS price, CAST(date_trunc('month', transaction_ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM txn_history WHERE uid IS NOT NULL
  UNION ALL
  SELECT uid, coalesce(price, 0.0), CAST(date_trunc('month', publish_time AT TIME ZONE 'UTC') AS DATE) FROM accepted_messages
), firsts AS (SELECT uid, min(month) AS cohort FROM bought WHERE month IS NOT NULL GROUP BY uid
), sizes AS (SELECT cohort, count(*) AS users FROM firsts GROUP BY cohort
), cells AS (
  SELECT f.cohort, date_diff('month', f.cohort, b.month) AS month_no, count(DISTINCT b.uid) AS buyers, sum(b.price) AS spend
  FROM bought b JOIN firsts f ON f.uid = b.uid WHERE b.month IS NOT NULL GROUP BY ALL
)
SELECT c.cohort, c.month_no, s.users, c.buyers, c.spend,
       (SELECT sum(e.spend) FROM cells e WHERE e.cohort = c.cohort AND e.month_no <= c.month_no) / s.users AS ltv
FROM cells c JOIN sizes s ON s.cohort = c.cohort
UNION ALL
SELECT NULL, NULL, count(DISTINCT uid), count(DISTINCT uid), sum(price), sum(price) / count(DISTINCT uid)
FROM bought WHERE month IS NULL HAVING count(*) > 0
