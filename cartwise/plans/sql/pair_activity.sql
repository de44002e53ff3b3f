-- Activity counts of every (user, merchant) pair of the log; NULL counts as one distinct value.
SELECT user_id, seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS lognum,
         CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS click,
         CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS shoppingcart,
         CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchase,
         CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favorite,
         CAST(count(DISTINCT row(item_id)) AS BIGINT) AS itemNum,
         CAST(count(DISTINCT row(cat_id)) AS BIGINT) AS catNum,
         CAST(count(DISTINCT row(time_stamp)) AS BIGINT) AS dayNum
  FROM user_log WHERE user_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY user_id, seller_id
