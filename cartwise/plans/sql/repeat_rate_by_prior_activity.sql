-- Repeat rate of distinct labelled pairs by the pair's active valid days before day 1111.
WITH prior AS (
  SELECT user_id, seller_id AS merchant_id, count(DISTINCT time_stamp) AS prior_days FROM user_log
  WHERE time_stamp BETWEEN 511 AND 1112 AND time_stamp % 100 >= 1 AND time_stamp % 100 <= CASE time_stamp // 100 WHEN 5 THEN 31 WHEN 6 THEN 30 WHEN 7 THEN 31 WHEN 8 THEN 31 WHEN 9 THEN 30 WHEN 10 THEN 31 WHEN 11 THEN 30 ELSE 0 END AND time_stamp < 1111 AND user_id IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY user_id, seller_id),
p AS (
  SELECT t.label, CAST(coalesce(pr.prior_days, 0) AS BIGINT) AS prior_days
  FROM (SELECT DISTINCT user_id, merchant_id, label FROM train_pairs) t
  LEFT JOIN prior pr ON pr.user_id = t.user_id AND pr.merchant_id = t.merchant_id)
SELECT prior_days, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeaters,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS repeat_rate
FROM p GROUP BY prior_days
