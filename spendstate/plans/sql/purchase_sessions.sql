-- Purchases in time, each user's in order; a pause of more than 30 minutes starts a session.
, timed AS (
  SELECT uid, price, message_id, epoch_us(publish_time) AS published,
         least(transaction_ts::HUGEINT * 1000, epoch_us(publish_time)) AS made
  FROM accepted_messages
), in_time AS (
  SELECT *, coalesce(made - lag(made) OVER (PARTITION BY uid ORDER BY made) > 1800000000, true) AS opens
  FROM timed WHERE published - made <= 21600000000
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY uid ORDER BY made, opens DESC, message_id ROWS UNBOUNDED PRECEDING) AS session
  FROM in_time
)
SELECT uid, make_timestamp(min(made)::BIGINT) AS session_start, make_timestamp(max(made)::BIGINT) AS session_end,
       count(*) AS purchases, sum(price) AS spend
FROM numbered GROUP BY uid, session
