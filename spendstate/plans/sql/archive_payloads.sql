-- Archived raw payloads, with the typed columns they were stored beside.
payloads AS (
  SELECT message_id, publish_time, subscription_name, attributes, data AS value,
         uid AS col_uid, item AS col_item, price AS col_price,
         transaction_id AS col_transaction_id, epoch_ms(transaction_ts) AS col_ts
  FROM txn_history WHERE data IS NOT NULL
)
