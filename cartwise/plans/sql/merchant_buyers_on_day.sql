-- Per merchant, buyers, purchase rows and new buyers (no purchase on an earlier valid day) on day 1111.
WITH pairs AS (
  SELECT user_id, seller_id,
         count(*) FILTER (WHERE time_stamp = 1111) AS on_day,
         count(*) FILTER (WHERE time_stamp BETWEEN 511 AND 1112 AND time_stamp % 100 >= 1 AND time_stamp % 100 <= CASE time_stamp // 100 WHEN 5 THEN 31 WHEN 6 THEN 30 WHEN 7 THEN 31 WHEN 8 THEN 31 WHEN 9 THEN 30 WHEN 10 THEN 31 WHEN 11 THEN 30 ELSE 0 END AND time_stamp < 1111) AS earlier
  FROM user_log WHERE action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY user_id, seller_id)
SELECT seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS buyers, CAST(sum(on_day) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE earlier = 0) AS BIGINT) AS new_buyers
FROM pairs WHERE on_day > 0 GROUP BY seller_id
