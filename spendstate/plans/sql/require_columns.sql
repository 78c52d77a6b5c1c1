-- Exported rows with a user id, numbers left as text.
SELECT batch_id, exported_at, uid, total, cnt FROM lookup_batches WHERE uid IS NOT NULL
