-- Exported lookup rows whose number texts convert (null reads as zero).
conformed_batches AS (
  SELECT batch_id, exported_at, uid,
         CASE WHEN total IS NULL THEN 0.0 ELSE TRY_CAST(trim(total) AS DOUBLE) END AS total,
         CASE WHEN cnt IS NULL THEN 0 ELSE TRY_CAST(cnt AS BIGINT) END AS cnt
  FROM lookup_batches
  WHERE (total IS NULL OR regexp_full_match(total, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'))
    AND (cnt IS NULL OR (regexp_full_match(cnt, '[+-]?[0-9]+') AND TRY_CAST(cnt AS BIGINT) IS NOT NULL))
)
