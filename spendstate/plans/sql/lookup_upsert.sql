-- The lookup table after upserting the archive seeds.
SELECT uid, total, cnt FROM upserted_lookup
