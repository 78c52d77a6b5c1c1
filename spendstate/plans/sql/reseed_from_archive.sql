-- Seeds recomputed from the archive extended by the accepted live messages.
, extended AS (
  SELECT uid, price FROM txn_history
  UNION ALL SELECT uid, price FROM accepted_messages
)
SELECT uid, coalesce(round(sum(price), 2), 0.0) AS total, count(*) AS cnt FROM extended WHERE uid IS NOT NULL GROUP BY uid
