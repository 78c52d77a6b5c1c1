-- Seed state per user.
SELECT uid, total, cnt FROM archive_seed
