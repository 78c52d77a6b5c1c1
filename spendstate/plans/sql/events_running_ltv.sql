-- Running lifetime value after every live event of the shared events table.
, ev AS (
  SELECT user_id, 'uid_' || user_id AS uid, coalesce(value, 0.0) AS price, CAST(event_id AS VARCHAR) AS transaction_id,
         epoch_ms(ts) AS transaction_ts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), seed AS (
  SELECT uid, round(sum(price), 2) AS total, count(uid) AS cnt
  FROM ev WHERE transaction_ts < 1705363200000 AND user_id % 5 <> 0 GROUP BY uid
)
SELECT t.uid, t.transaction_id, round(coalesce(s.total, 0) + sum(t.price) OVER w, 2) AS total,
       coalesce(s.cnt, 0) + count(*) OVER w AS cnt
FROM ev t LEFT JOIN seed s ON s.uid = t.uid
WHERE t.transaction_ts >= 1705363200000 AND t.user_id % 7 <> 0
WINDOW w AS (PARTITION BY t.uid ORDER BY t.transaction_ts, t.transaction_id, t.price ROWS UNBOUNDED PRECEDING)
