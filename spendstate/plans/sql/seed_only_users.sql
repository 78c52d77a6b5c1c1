-- Seeded users without accepted messages.
SELECT uid, total, cnt FROM archive_seed WHERE uid NOT IN (SELECT uid FROM accepted_messages)
