WITH pairs AS (
    SELECT user_id, merchant_id FROM train_pairs UNION SELECT user_id, merchant_id FROM test_pairs
), users AS (
    SELECT user_id, count(*) AS user_rows, count(*) FILTER (action_type = 2) AS user_purchases,
           count(DISTINCT seller_id) AS user_merchants
    FROM user_log GROUP BY user_id
), buyers AS (
    SELECT seller_id, user_id, count(DISTINCT time_stamp) AS days
    FROM user_log WHERE action_type = 2 AND user_id IS NOT NULL GROUP BY ALL
), merchants AS (
    SELECT seller_id AS merchant_id, count(DISTINCT user_id) AS merchant_users FROM user_log GROUP BY 1
), loyal AS (
    SELECT seller_id AS merchant_id, count(*) AS merchant_buyers, count(*) FILTER (days >= 2) AS merchant_repeat_buyers
    FROM buyers GROUP BY 1
)
SELECT user_id, merchant_id, coalesce(user_rows, 0) AS user_rows, coalesce(user_purchases, 0) AS user_purchases,
       coalesce(user_merchants, 0) AS user_merchants, coalesce(merchant_users, 0) AS merchant_users,
       coalesce(merchant_buyers, 0) AS merchant_buyers, coalesce(merchant_repeat_buyers, 0) AS merchant_repeat_buyers,
       merchant_repeat_buyers / nullif(merchant_buyers, 0) AS merchant_repeat_share
FROM pairs LEFT JOIN users USING (user_id) LEFT JOIN merchants USING (merchant_id) LEFT JOIN loyal USING (merchant_id)
