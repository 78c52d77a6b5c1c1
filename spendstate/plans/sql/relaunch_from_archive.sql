-- Totals of a run that starts from an archive holding the messages before the cut.
, archived AS (
  SELECT uid, price, message_id FROM txn_history
  UNION ALL
  SELECT uid, price, message_id FROM accepted_messages WHERE publish_time < TIMESTAMPTZ '2026-01-08 00:00:00+00'
), seeds AS (
  SELECT uid, coalesce(round(sum(price), 2), 0.0) AS total, count(*) AS cnt FROM archived WHERE uid IS NOT NULL GROUP BY uid
), applied AS (
  SELECT uid, sum(price) AS total, count(*) AS cnt FROM accepted_messages
  WHERE message_id NOT IN (SELECT message_id FROM archived WHERE message_id IS NOT NULL) GROUP BY uid
)
SELECT coalesce(s.uid, a.uid) AS uid, coalesce(s.total, 0.0) + coalesce(a.total, 0.0) AS total,
       coalesce(s.cnt, 0) + coalesce(a.cnt, 0) AS cnt
FROM seeds s FULL OUTER JOIN applied a ON a.uid = s.uid
