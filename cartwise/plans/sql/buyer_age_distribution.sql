-- Age breakdown of the profile rows of users who purchased on day 1111.
SELECT age_range, CAST(count(*) AS BIGINT) AS cnt FROM user_info
WHERE user_id IN (SELECT user_id FROM user_log WHERE action_type = 2 AND time_stamp = 1111 AND user_id IS NOT NULL)
GROUP BY age_range
