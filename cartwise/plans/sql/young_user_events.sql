-- Log rows of users with at least one young profile row.
SELECT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM user_log
WHERE user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))
