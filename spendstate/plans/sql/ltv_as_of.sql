-- Lifetime spend and count from messages with event time before 2026-01-08.
SELECT coalesce(s.uid, m.uid) AS uid, coalesce(s.total, 0.0) + coalesce(m.total, 0.0) AS total,
       coalesce(s.cnt, 0) + coalesce(m.cnt, 0) AS cnt
FROM archive_seed s FULL OUTER JOIN (
  SELECT uid, sum(price) AS total, count(*) AS cnt FROM accepted_messages
  WHERE transaction_ts < epoch_ms(TIMESTAMP '2026-01-08 00:00:00') GROUP BY uid) m ON s.uid = m.uid
