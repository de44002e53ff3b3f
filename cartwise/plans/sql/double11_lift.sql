-- Per merchant, engagement on day 1111 against its mean over its other active valid days.
WITH per_day AS (
  SELECT seller_id, time_stamp, count(*) AS n FROM user_log
  WHERE action_type IN (1, 2, 3) AND seller_id IS NOT NULL AND time_stamp BETWEEN 511 AND 1112 AND time_stamp % 100 >= 1 AND time_stamp % 100 <= CASE time_stamp // 100 WHEN 5 THEN 31 WHEN 6 THEN 30 WHEN 7 THEN 31 WHEN 8 THEN 31 WHEN 9 THEN 30 WHEN 10 THEN 31 WHEN 11 THEN 30 ELSE 0 END
  GROUP BY 1, 2),
m AS (
  SELECT seller_id AS merchant_id,
         CAST(coalesce(sum(n) FILTER (WHERE time_stamp = 1111), 0) AS BIGINT) AS day_cnt,
         CAST(count(*) FILTER (WHERE time_stamp <> 1111) AS BIGINT) AS other_days,
         sum(n) FILTER (WHERE time_stamp <> 1111) AS other_rows
  FROM per_day GROUP BY seller_id)
SELECT merchant_id, day_cnt, other_days,
       CASE WHEN other_days = 0 THEN NULL ELSE other_rows::DOUBLE / other_days END AS other_mean,
       CASE WHEN other_days = 0 THEN NULL ELSE day_cnt / (other_rows::DOUBLE / other_days) END AS lift
FROM m WHERE day_cnt > 0
