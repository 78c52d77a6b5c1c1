-- Event time of accepted deliveries as a UTC timestamp and back to epoch ms.
SELECT message_id, transaction_ts, make_timestamp(transaction_ts * 1000) AS event_time,
       epoch_ms(make_timestamp(transaction_ts * 1000)) AS event_ms
FROM decoded_messages WHERE reason IS NULL
