-- The live topic's deliveries, as payloads to decode.
payloads AS (
  SELECT message_id, publish_time, subscription_name, attributes, value FROM txn_messages
)
