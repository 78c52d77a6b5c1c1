-- Users whose lookup row differs from the recomputed seed.
SELECT * FROM (
  SELECT coalesce(l.uid, s.uid) AS uid,
    CASE WHEN l.uid IS NULL THEN 'missing' WHEN s.uid IS NULL THEN 'extra'
         WHEN l.cnt IS NULL OR l.cnt <> s.cnt THEN 'cnt'
         WHEN l.total IS NULL OR abs(l.total - s.total) > 0.005 THEN 'total' END AS kind,
    l.total AS lookup_total, CAST(l.cnt AS BIGINT) AS lookup_cnt, s.total AS seed_total, s.cnt AS seed_cnt
  FROM ltv_lookup l FULL OUTER JOIN archive_seed s ON l.uid = s.uid
) WHERE kind IS NOT NULL
