-- The first-arrived row of each (user, item, action), NULL equal to NULL, over the whole log.
SELECT DISTINCT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM (
  SELECT *, min(log_seq) OVER (PARTITION BY user_id, item_id, action_type) AS first_seq FROM user_log)
WHERE log_seq = first_seq
