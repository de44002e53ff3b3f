-- Valid log rows, one per log_seq (re-delivered copies are identical rows).
SELECT DISTINCT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
FROM user_log
WHERE log_seq IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND seller_id IS NOT NULL
  AND action_type IN (0, 1, 2, 3) AND time_stamp BETWEEN 511 AND 1112 AND time_stamp % 100 >= 1 AND time_stamp % 100 <= CASE time_stamp // 100 WHEN 5 THEN 31 WHEN 6 THEN 30 WHEN 7 THEN 31 WHEN 8 THEN 31 WHEN 9 THEN 30 WHEN 10 THEN 31 WHEN 11 THEN 30 ELSE 0 END
