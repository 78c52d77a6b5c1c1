-- Stored lookup rows of users seen among accepted messages.
SELECT uid, coalesce(total, 0.0) AS total, coalesce(CAST(cnt AS BIGINT), 0) AS cnt
FROM ltv_lookup WHERE uid IN (SELECT uid FROM decoded_messages WHERE reason IS NULL)
