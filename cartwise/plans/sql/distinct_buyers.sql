-- Users with a purchase on day 1111 and their number of purchase rows.
SELECT user_id, CAST(count(*) AS BIGINT) AS n_purchases FROM user_log
WHERE action_type = 2 AND time_stamp = 1111 AND user_id IS NOT NULL GROUP BY user_id
