-- Final state of streamed users, seeded from the upserted lookup table.
SELECT m.uid, coalesce(l.total, 0.0) + m.total AS total, coalesce(l.cnt, 0) + m.cnt AS cnt
FROM (SELECT uid, sum(price) AS total, count(*) AS cnt FROM accepted_messages GROUP BY uid) m
LEFT JOIN upserted_lookup l ON l.uid = m.uid
