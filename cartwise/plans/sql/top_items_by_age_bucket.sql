-- Each age bucket's 10 items with the most engagement rows on day 1111 (every profile row matched).
SELECT age_range, rank, item_id, cnt FROM (
  SELECT i.age_range, l.item_id, CAST(count(*) AS BIGINT) AS cnt,
         CAST(row_number() OVER (PARTITION BY i.age_range ORDER BY count(*) DESC, l.item_id) AS BIGINT) AS rank
  FROM user_log l JOIN user_info i ON i.user_id = l.user_id
  WHERE l.time_stamp = 1111 AND l.action_type IN (1, 2, 3) AND l.item_id IS NOT NULL
  GROUP BY i.age_range, l.item_id)
WHERE rank <= 10
