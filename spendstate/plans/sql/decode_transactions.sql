-- Typed transactions of every accepted delivery, repeats kept.
SELECT message_id, publish_time, uid, item, price, transaction_id, transaction_ts
FROM decoded_messages WHERE reason IS NULL
