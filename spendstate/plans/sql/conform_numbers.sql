-- Exported rows whose number texts convert.
SELECT batch_id, exported_at, uid, total, cnt FROM conformed_batches
