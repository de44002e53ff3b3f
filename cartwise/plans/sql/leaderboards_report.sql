-- The four boards of the activity report for day 1111, k 100, as (board, rank, id, cnt).
WITH items AS (
  SELECT item_id AS id, count(*) AS cnt FROM user_log
  WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) GROUP BY item_id),
item_firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, action_type ORDER BY log_seq) AS rn
    FROM user_log) WHERE rn = 1),
items_dedup AS (
  SELECT item_id AS id, count(*) AS cnt FROM item_firsts
  WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY item_id),
entries AS (
  SELECT p.merchant_id, e.entry
  FROM packed_log p, unnest(string_split(p.activity_log, '#')) AS e(entry)
  WHERE p.age_range IN ('1', '2', '3') AND e.entry <> ''),
packed AS (
  SELECT merchant_id AS id,
         sum(CASE WHEN right(entry, 1) IN ('1', '2', '3') AND len(string_split(entry, ':')) = 5
                   AND TRY_CAST(string_split(entry, ':')[4] AS INTEGER) = 1111 THEN 1 ELSE 0 END) AS cnt
  FROM entries GROUP BY merchant_id),
young_firsts AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.user_id, l.item_id, l.action_type ORDER BY l.log_seq) AS rn
    FROM user_log l WHERE l.user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))) WHERE rn = 1),
merchants AS (
  SELECT seller_id AS id, count(*) AS cnt FROM young_firsts
  WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY seller_id),
boards AS (
  SELECT 'top_items' AS board, id, cnt FROM items
  UNION ALL SELECT 'top_items_dedup', id, cnt FROM items_dedup
  UNION ALL SELECT 'top_young_merchants_packed', id, cnt FROM packed WHERE cnt > 0
  UNION ALL SELECT 'top_young_merchants', id, cnt FROM merchants)
SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY cnt DESC, id ASC NULLS LAST) AS BIGINT) AS rank,
       id, CAST(cnt AS BIGINT) AS cnt
FROM boards QUALIFY rank <= 100
