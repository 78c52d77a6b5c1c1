-- The lookup table the stream starts from: the finished upsert.
SELECT uid, total, cnt FROM upserted_lookup
