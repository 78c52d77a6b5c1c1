-- Final state of streamed users; those first seen after the lookup refresh start from the refreshed table.
, refreshed_rows AS (
  SELECT uid, total, cnt FROM (
    SELECT uid, total, cnt, row_number() OVER (PARTITION BY uid ORDER BY batch_id DESC, exported_at DESC, cnt DESC, total DESC) AS rn
    FROM conformed_batches WHERE uid IS NOT NULL) WHERE rn = 1
), refreshed AS (
  SELECT uid, total, cnt FROM refreshed_rows
  UNION ALL
  SELECT uid, total, cnt FROM upserted_lookup WHERE uid NOT IN (SELECT uid FROM refreshed_rows)
), streamed AS (
  SELECT uid, sum(price) AS total, count(*) AS cnt, min(publish_time) < TIMESTAMPTZ '2026-01-08 00:00:00+00' AS early
  FROM accepted_messages GROUP BY uid
)
SELECT m.uid, coalesce(CASE WHEN m.early THEN u.total ELSE r.total END, 0.0) + m.total AS total,
       coalesce(CASE WHEN m.early THEN u.cnt ELSE r.cnt END, 0) + m.cnt AS cnt
FROM streamed m LEFT JOIN upserted_lookup u ON u.uid = m.uid LEFT JOIN refreshed r ON r.uid = m.uid
