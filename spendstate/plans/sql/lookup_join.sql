-- Accepted messages with their lookup-table seed.
SELECT a.message_id, a.uid, a.price,
       CASE WHEN l.uid IS NOT NULL THEN coalesce(l.total, 0.0) END AS seed_total,
       CASE WHEN l.uid IS NOT NULL THEN coalesce(CAST(l.cnt AS BIGINT), 0) END AS seed_cnt
FROM accepted_messages a LEFT JOIN ltv_lookup l ON l.uid = a.uid
