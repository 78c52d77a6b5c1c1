-- Exact hourly volume of the topic by UTC hour of publish time.
, spend AS (
  SELECT date_trunc('hour', publish_time) AS hour, sum(price) AS spend FROM accepted_messages GROUP BY 1
)
SELECT v.hour, v.deliveries, v.messages, v.accepted, v.rejected, v.users, coalesce(s.spend, 0.0) AS spend
FROM (
  SELECT date_trunc('hour', publish_time) AS hour, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
         count(DISTINCT CASE WHEN reason IS NULL THEN message_id END) AS accepted,
         count(DISTINCT CASE WHEN reason IS NOT NULL THEN message_id END) AS rejected,
         count(DISTINCT CASE WHEN reason IS NULL THEN uid END) AS users
  FROM decoded_messages GROUP BY 1
) v LEFT JOIN spend s ON s.hour = v.hour
