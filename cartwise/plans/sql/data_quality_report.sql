-- Rows breaking each data rule, per table.
WITH log_pairs AS (
  SELECT DISTINCT user_id, seller_id AS merchant_id FROM user_log WHERE user_id IS NOT NULL AND seller_id IS NOT NULL),
users AS (
  SELECT user_id, count(*) AS rows, count(DISTINCT row(age_range, gender)) AS versions FROM user_info GROUP BY user_id),
lg AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE item_id IS NULL) AS null_item,
         count(*) FILTER (WHERE seller_id IS NULL) AS null_seller,
         count(*) FILTER (WHERE action_type IS NULL OR action_type NOT IN (0, 1, 2, 3)) AS bad_action,
         count(*) FILTER (WHERE NOT coalesce(time_stamp BETWEEN 511 AND 1112 AND time_stamp % 100 >= 1 AND time_stamp % 100 <= CASE time_stamp // 100 WHEN 5 THEN 31 WHEN 6 THEN 30 WHEN 7 THEN 31 WHEN 8 THEN 31 WHEN 9 THEN 30 WHEN 10 THEN 31 WHEN 11 THEN 30 ELSE 0 END, false)) AS bad_day,
         count(*) - count(DISTINCT log_seq) AS redelivered,
         count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info)) AS no_profile
  FROM user_log),
pk AS (
  SELECT count(*) FILTER (WHERE age_range NOT IN ('0', '1', '2', '3', '4', '5', '6', '7', '8')) AS bad_age,
         count(*) FILTER (WHERE list_contains(string_split(activity_log, '#'), '')) AS empty_entry,
         count(*) FILTER (WHERE len(list_filter(string_split(activity_log, '#'),
                                              lambda x: x <> '' AND len(string_split(x, ':')) < 5)) > 0) AS short_entry
  FROM packed_log)
SELECT 'user_log' AS table_name, 'null_user' AS rule, CAST(null_user AS BIGINT) AS n FROM lg
UNION ALL SELECT 'user_log', 'null_item', null_item FROM lg
UNION ALL SELECT 'user_log', 'null_seller', null_seller FROM lg
UNION ALL SELECT 'user_log', 'bad_action', bad_action FROM lg
UNION ALL SELECT 'user_log', 'bad_day', bad_day FROM lg
UNION ALL SELECT 'user_log', 'redelivered', redelivered FROM lg
UNION ALL SELECT 'user_log', 'no_profile', no_profile FROM lg
UNION ALL SELECT 'user_info', 'repeated', (SELECT count(*) FROM user_info) - (SELECT count(DISTINCT user_id) FROM user_info)
UNION ALL SELECT 'user_info', 'conflicting', (SELECT coalesce(sum(rows), 0) FROM users WHERE versions > 1)
UNION ALL SELECT 'user_info', 'null_age', (SELECT count(*) FROM user_info WHERE age_range IS NULL)
UNION ALL SELECT 'user_info', 'null_gender', (SELECT count(*) FROM user_info WHERE gender IS NULL)
UNION ALL SELECT 'train_pairs', 'repeated',
  (SELECT count(*) FROM train_pairs) - (SELECT count(*) FROM (SELECT DISTINCT user_id, merchant_id FROM train_pairs))
UNION ALL SELECT 'train_pairs', 'no_activity',
  (SELECT count(*) FROM train_pairs t WHERE NOT EXISTS (
     SELECT 1 FROM log_pairs p WHERE p.user_id = t.user_id AND p.merchant_id = t.merchant_id))
UNION ALL SELECT 'test_pairs', 'repeated',
  (SELECT count(*) FROM test_pairs) - (SELECT count(*) FROM (SELECT DISTINCT user_id, merchant_id FROM test_pairs))
UNION ALL SELECT 'test_pairs', 'no_activity',
  (SELECT count(*) FROM test_pairs t WHERE NOT EXISTS (
     SELECT 1 FROM log_pairs p WHERE p.user_id = t.user_id AND p.merchant_id = t.merchant_id))
UNION ALL SELECT 'packed_log', 'bad_age', bad_age FROM pk
UNION ALL SELECT 'packed_log', 'empty_entry', empty_entry FROM pk
UNION ALL SELECT 'packed_log', 'short_entry', short_entry FROM pk
