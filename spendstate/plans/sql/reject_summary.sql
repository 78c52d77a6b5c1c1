-- Rejected rows and distinct message ids per reason.
SELECT reason, count(*) AS rows, count(DISTINCT message_id) AS messages
FROM decoded_messages WHERE reason IS NOT NULL GROUP BY reason
