-- Accepted messages as archive rows.
SELECT uid, item, price, transaction_id, make_timestamp(transaction_ts * 1000) AS transaction_ts, subscription_name,
       message_id, publish_time, value AS data, attributes
FROM accepted_messages
