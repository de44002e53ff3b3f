-- Merchants by first-seen non-click rows on day 1111 from users with a young profile row.
WITH young AS (SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3)),
firsts AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.user_id, l.item_id, l.action_type ORDER BY l.log_seq) AS rn
    FROM user_log l WHERE l.user_id IN (SELECT user_id FROM young)) WHERE rn = 1),
counts AS (
  SELECT seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS cnt FROM firsts
  WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, merchant_id ASC NULLS LAST) AS BIGINT) AS rank, merchant_id, cnt
FROM counts QUALIFY rank <= 100
