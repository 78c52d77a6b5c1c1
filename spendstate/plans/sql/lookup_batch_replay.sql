-- The lookup table after applying every exported batch in export order.
, winners AS (
  SELECT uid, total, cnt FROM (
    SELECT uid, total, cnt, row_number() OVER (PARTITION BY uid ORDER BY batch_id DESC, exported_at DESC, cnt DESC, total DESC) AS rn
    FROM conformed_batches WHERE uid IS NOT NULL) WHERE rn = 1
)
SELECT uid, total, cnt FROM winners
UNION ALL
SELECT uid, total, CAST(cnt AS BIGINT) FROM ltv_lookup WHERE uid NOT IN (SELECT uid FROM winners)
