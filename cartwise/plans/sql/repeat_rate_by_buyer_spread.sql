-- Repeat rate of distinct labelled pairs by the number of merchants the user bought from on day 1111.
WITH spread AS (
  SELECT user_id, count(DISTINCT seller_id) AS merchants FROM user_log
  WHERE time_stamp = 1111 AND action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY user_id),
p AS (
  SELECT t.user_id, t.merchant_id, t.label, CAST(coalesce(s.merchants, 0) AS BIGINT) AS merchants
  FROM (SELECT DISTINCT user_id, merchant_id, label FROM train_pairs) t LEFT JOIN spread s ON s.user_id = t.user_id)
SELECT merchants, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeaters,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS repeat_rate
FROM p GROUP BY merchants
