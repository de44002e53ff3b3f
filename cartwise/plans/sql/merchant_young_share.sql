-- Per merchant, its season engagement rows and the share from users with a young profile row.
SELECT seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))) AS BIGINT) AS young,
       (count(*) FILTER (WHERE user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))))::DOUBLE / count(*)
         AS young_share
FROM user_log WHERE action_type IN (1, 2, 3) AND seller_id IS NOT NULL GROUP BY seller_id
