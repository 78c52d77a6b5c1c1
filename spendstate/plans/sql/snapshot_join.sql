-- Accepted messages with their archive seed.
SELECT a.message_id, a.uid, a.price, s.total AS seed_total, s.cnt AS seed_cnt
FROM accepted_messages a LEFT JOIN archive_seed s ON s.uid = a.uid
