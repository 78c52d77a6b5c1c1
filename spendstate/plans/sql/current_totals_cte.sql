-- Each user's current state: seed plus accepted messages, seed-only users included.
current_state AS (
  SELECT coalesce(s.uid, m.uid) AS uid,
         coalesce(s.total, 0.0) + coalesce(m.total, 0.0) AS total,
         coalesce(s.cnt, 0) + coalesce(m.cnt, 0) AS cnt,
         m.uid IS NOT NULL AS streamed
  FROM archive_seed s
  FULL OUTER JOIN (SELECT uid, sum(price) AS total, count(*) AS cnt FROM accepted_messages GROUP BY uid) m
    ON s.uid = m.uid
)
