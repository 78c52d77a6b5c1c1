-- Rejected deliveries as the rejects stream writes them.
SELECT message_id, value, reason FROM decoded_messages WHERE reason IS NOT NULL
