WITH days AS (
    SELECT strftime(day, '%m%d')::INT AS code
    FROM generate_series(DATE '2001-05-11', DATE '2001-11-12', INTERVAL 1 DAY) AS t(day)
), rows AS (
    SELECT user_id, seller_id AS merchant_id, item_id, cat_id, time_stamp, action_type
    FROM user_log SEMI JOIN days ON code = time_stamp
    WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
), buyers AS (
    SELECT user_id, merchant_id, min(time_stamp) AS promotion_day, (max(time_stamp) > min(time_stamp))::INT AS label
    FROM rows WHERE action_type = 2 GROUP BY ALL HAVING min(time_stamp) IN (618, 909)
), activity AS (
    SELECT promotion_day, user_id, merchant_id, label, count(*) AS lognum,
           count(*) FILTER (action_type = 0) AS click, count(*) FILTER (action_type = 1) AS shoppingcart,
           count(*) FILTER (action_type = 2) AS purchase, count(*) FILTER (action_type = 3) AS favorite,
           count(DISTINCT coalesce(item_id, -1)) AS "itemNum", count(DISTINCT coalesce(cat_id, -1)) AS "catNum",
           count(DISTINCT time_stamp) AS "dayNum"
    FROM rows JOIN buyers USING (user_id, merchant_id)
    WHERE time_stamp <= promotion_day GROUP BY ALL
)
SELECT promotion_day, user_id, merchant_id, label, age_range, gender, lognum, click, shoppingcart, purchase, favorite,
       "itemNum", "catNum", "dayNum"
FROM activity JOIN user_info USING (user_id)
WHERE age_range <> 0 AND gender <> 2
