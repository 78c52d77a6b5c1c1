-- Archived and live transactions with the exported seed in force when they were published.
SELECT t.message_id, t.uid, t.publish_time, s.batch_id, s.exported_at, s.total, s.cnt
FROM (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT message_id, uid, publish_time FROM txn_history WHERE uid IS NOT NULL
    UNION ALL
    SELECT message_id, uid, publish_time FROM accepted_messages
  )
) t LEFT JOIN conformed_batches s ON s.uid = t.uid AND s.exported_at <= t.publish_time
QUALIFY row_number() OVER (
  PARTITION BY t.n ORDER BY s.exported_at DESC NULLS LAST, s.batch_id DESC, s.cnt DESC, s.total DESC
) = 1
