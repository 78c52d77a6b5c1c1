-- Accepted messages, one row per message id (copies of a message id are identical).
accepted_messages AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(uid) AS uid,
         any_value(item) AS item, any_value(price) AS price,
         any_value(transaction_id) AS transaction_id, any_value(transaction_ts) AS transaction_ts,
         any_value(subscription_name) AS subscription_name, any_value(attributes) AS attributes,
         any_value(value) AS value
  FROM decoded_messages WHERE reason IS NULL GROUP BY message_id
)
