-- Rows and distinct users per day code and action.
SELECT time_stamp, action_type, CAST(count(*) AS BIGINT) AS cnt, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_log GROUP BY 1, 2
