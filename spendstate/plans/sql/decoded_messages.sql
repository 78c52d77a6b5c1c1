-- Every payload with its decoded transaction and reject reason.
-- A repeated key keeps its last value; a payload must be exactly one JSON object.
decoded_messages AS (
  WITH raw AS (
    SELECT row_number() OVER () AS rid, *,
      json_type(CASE WHEN coalesce(json_valid(value), false) THEN value ELSE 'null' END) = 'OBJECT' AS is_object
    FROM payloads
  ),
  objects AS (
    SELECT rid, CASE WHEN is_object THEN value ELSE '{}' END AS value FROM raw WHERE is_object
  ),
  fields AS (
    SELECT o.rid, e.key, arg_max(e.value, e.id) AS jv, arg_max(e.type, e.id) AS jt
    FROM objects o, json_each(o.value) e
    WHERE e.key IN ('uid', 'item', 'price', 'transaction_id', 'transaction_ts')
    GROUP BY o.rid, e.key
  ),
  wide AS (
    SELECT rid,
      count(*) AS present,
      max(CASE WHEN key = 'uid' THEN jt END) AS uid_t,
      max(CASE WHEN key = 'uid' THEN jv END) AS uid_v,
      max(CASE WHEN key = 'item' THEN jt END) AS item_t,
      max(CASE WHEN key = 'item' THEN jv END) AS item_v,
      max(CASE WHEN key = 'price' THEN jt END) AS price_t,
      max(CASE WHEN key = 'price' THEN jv END) AS price_v,
      max(CASE WHEN key = 'transaction_id' THEN jt END) AS tid_t,
      max(CASE WHEN key = 'transaction_id' THEN jv END) AS tid_v,
      max(CASE WHEN key = 'transaction_ts' THEN jt END) AS ts_t,
      max(CASE WHEN key = 'transaction_ts' THEN jv END) AS ts_v
    FROM fields GROUP BY rid
  ),
  typed AS (
    SELECT rid, present, uid_t, item_t, price_t, tid_t, ts_t,
      json_extract_string(uid_v, '$') AS uid_text, json_extract_string(item_v, '$') AS item_text,
      json_extract_string(tid_v, '$') AS tid_text,
      CASE WHEN uid_t = 'VARCHAR' THEN json_extract_string(uid_v, '$') END AS uid,
      CASE WHEN item_t = 'VARCHAR' THEN json_extract_string(item_v, '$') END AS item,
      CASE WHEN price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(price_v AS VARCHAR) AS DOUBLE) ELSE 0.0 END AS price,
      CASE WHEN tid_t = 'VARCHAR' THEN json_extract_string(tid_v, '$') END AS transaction_id,
      ts_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS ts_number,
      CASE WHEN ts_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(trunc(TRY_CAST(CAST(ts_v AS VARCHAR) AS DECIMAL(38, 18))) AS BIGINT)
           ELSE 0 END AS transaction_ts
    FROM wide
  )
  SELECT r.* EXCLUDE (rid, is_object),
    t.uid, t.item, t.price, t.transaction_id, t.transaction_ts,
    t.uid_t, t.item_t, t.price_t, t.tid_t, t.ts_t, t.uid_text, t.item_text, t.tid_text,
    CASE WHEN NOT r.is_object THEN 'malformed'
         WHEN coalesce(t.present, 0) < 5 THEN 'missing_field'
         WHEN t.uid_t <> 'VARCHAR' THEN 'null_key'
         WHEN t.ts_number AND t.transaction_ts IS NULL THEN 'out_of_range'
    END AS reason
  FROM raw r LEFT JOIN typed t ON t.rid = r.rid
)
