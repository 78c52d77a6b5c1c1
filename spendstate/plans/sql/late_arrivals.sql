-- Messages published more than a minute after their event time.
SELECT message_id, uid, epoch_ms(publish_time) - transaction_ts AS lateness_ms
FROM accepted_messages WHERE epoch_ms(publish_time) - transaction_ts > 60000
