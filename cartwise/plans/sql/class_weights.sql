-- Balanced class weight n / (2 n_c) of every cleaned training row.
WITH act AS (
  SELECT user_id, seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS lognum,
         CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS click,
         CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS shoppingcart,
         CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchase,
         CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favorite,
         CAST(count(DISTINCT row(item_id)) AS BIGINT) AS itemNum,
         CAST(count(DISTINCT row(cat_id)) AS BIGINT) AS catNum,
         CAST(count(DISTINCT row(time_stamp)) AS BIGINT) AS dayNum
  FROM user_log WHERE user_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY user_id, seller_id),
tf AS (
SELECT t.user_id, t.merchant_id, t.label, nullif(i.age_range, 0) AS age_range, nullif(i.gender, 2) AS gender,
       a.lognum, a.click, a.shoppingcart, a.purchase, a.favorite, a.itemNum, a.catNum, a.dayNum
FROM train_pairs t
JOIN user_info i ON i.user_id = t.user_id
JOIN act a ON a.user_id = t.user_id AND a.merchant_id = t.merchant_id
WHERE nullif(i.age_range, 0) IS NOT NULL AND nullif(i.gender, 2) IS NOT NULL)
SELECT user_id, merchant_id, label,
       (SELECT count(*) FROM tf)::DOUBLE / (2 * count(*) OVER (PARTITION BY label)) AS weight
FROM tf
