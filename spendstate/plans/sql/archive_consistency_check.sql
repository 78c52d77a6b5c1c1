-- payloads: archive
-- Archive rows whose raw payload disagrees with their typed columns.
SELECT message_id, col_transaction_id AS transaction_id, mismatch FROM (
  SELECT message_id, col_transaction_id,
    CASE WHEN reason IN ('malformed', 'missing_field') THEN 'undecodable' ELSE concat_ws(',',
      CASE WHEN uid_text IS DISTINCT FROM col_uid THEN 'uid' END,
      CASE WHEN item_text IS DISTINCT FROM col_item THEN 'item' END,
      CASE WHEN price_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
             OR (CASE WHEN price_t <> 'NULL' THEN price END) IS DISTINCT FROM col_price THEN 'price' END,
      CASE WHEN tid_text IS DISTINCT FROM col_transaction_id THEN 'transaction_id' END,
      CASE WHEN ts_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
             OR (CASE WHEN ts_t <> 'NULL' THEN transaction_ts END) IS DISTINCT FROM col_ts THEN 'transaction_ts' END
    ) END AS mismatch
  FROM decoded_messages
) WHERE mismatch <> ''
