-- Codes of each model feature with at most 8 distinct values: 0 first, then ascending.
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
WHERE nullif(i.age_range, 0) IS NOT NULL AND nullif(i.gender, 2) IS NOT NULL),
long AS (
  SELECT 'age_range' AS feature, 0 AS slot, CAST(age_range AS DOUBLE) AS value FROM tf
  UNION ALL SELECT 'gender', 1, CAST(gender AS DOUBLE) FROM tf
  UNION ALL SELECT 'lognum', 2, CAST(lognum AS DOUBLE) FROM tf
  UNION ALL SELECT 'click', 3, CAST(click AS DOUBLE) FROM tf
  UNION ALL SELECT 'shoppingcart', 4, CAST(shoppingcart AS DOUBLE) FROM tf
  UNION ALL SELECT 'purchase', 5, CAST(purchase AS DOUBLE) FROM tf
  UNION ALL SELECT 'favorite', 6, CAST(favorite AS DOUBLE) FROM tf),
vals AS (SELECT DISTINCT feature, slot, value FROM long),
small AS (SELECT feature FROM vals GROUP BY feature HAVING count(*) <= 8)
SELECT feature, CAST(slot AS INTEGER) AS slot, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY (value <> 0)::INT, value) - 1 AS INTEGER) AS index
FROM vals WHERE feature IN (SELECT feature FROM small)
