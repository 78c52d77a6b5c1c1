-- The lookup table after upserting the archive seeds.
upserted_lookup AS (
  SELECT uid, total, cnt FROM archive_seed
  UNION ALL
  SELECT uid, total, CAST(cnt AS BIGINT) FROM ltv_lookup WHERE uid NOT IN (SELECT uid FROM archive_seed)
)
