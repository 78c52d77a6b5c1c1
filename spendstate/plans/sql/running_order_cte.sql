-- Accepted messages with seeded running totals in event order per user.
running_state AS (
  SELECT a.message_id, a.uid, a.transaction_id,
         coalesce(s.total, 0.0) + sum(a.price) OVER w AS total,
         coalesce(s.cnt, 0) + count(*) OVER w AS cnt,
         CASE WHEN row_number() OVER w > 1 THEN 'state' WHEN s.uid IS NOT NULL THEN 'seed' ELSE 'new' END AS origin
  FROM accepted_messages a LEFT JOIN archive_seed s ON s.uid = a.uid
  WINDOW w AS (PARTITION BY a.uid ORDER BY a.transaction_ts NULLS FIRST, a.transaction_id NULLS FIRST,
               a.message_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
