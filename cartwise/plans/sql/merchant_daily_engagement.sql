-- Per merchant and day code, cart, purchase and favourite rows and engaged users.
SELECT seller_id AS merchant_id, time_stamp,
       CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourites,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_log WHERE action_type IN (1, 2, 3) AND seller_id IS NOT NULL AND time_stamp IS NOT NULL
GROUP BY 1, 2
