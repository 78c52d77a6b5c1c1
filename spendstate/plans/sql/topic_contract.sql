-- Violations of the topic schema per field among accepted deliveries.
SELECT field, violations FROM (
  SELECT 0 AS pos, 'uid' AS field, count_if(uid_t IS DISTINCT FROM 'VARCHAR') AS violations FROM decoded_messages WHERE reason IS NULL
  UNION ALL SELECT 1, 'item', count_if(item_t IS DISTINCT FROM 'VARCHAR') FROM decoded_messages WHERE reason IS NULL
  UNION ALL SELECT 2, 'price', count_if(price_t IS NULL OR price_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FROM decoded_messages WHERE reason IS NULL
  UNION ALL SELECT 3, 'transaction_id', count_if(tid_t IS DISTINCT FROM 'VARCHAR') FROM decoded_messages WHERE reason IS NULL
  UNION ALL SELECT 4, 'transaction_ts', count_if(ts_t IS NULL OR ts_t NOT IN ('BIGINT', 'UBIGINT')) FROM decoded_messages WHERE reason IS NULL
) ORDER BY pos
