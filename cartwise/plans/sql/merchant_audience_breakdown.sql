-- Per merchant, season engagement rows by the acting users' profile (every profile row matched).
SELECT l.seller_id AS merchant_id, i.user_id IS NOT NULL AS profiled, i.age_range, i.gender,
       CAST(count(*) AS BIGINT) AS cnt, CAST(count(DISTINCT l.user_id) AS BIGINT) AS users
FROM user_log l LEFT JOIN user_info i ON i.user_id = l.user_id
WHERE l.action_type IN (1, 2, 3) AND l.seller_id IS NOT NULL
GROUP BY 1, 2, 3, 4
