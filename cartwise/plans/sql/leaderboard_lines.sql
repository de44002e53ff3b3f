-- The item and young-merchant boards of day 1111 as text lines in the compact and spaced styles.
WITH items AS (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_id ASC NULLS LAST) AS BIGINT) AS rank, item_id AS id, cnt
  FROM (SELECT item_id, count(*) AS cnt
        FROM user_log WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) GROUP BY item_id)
  QUALIFY rank <= 100),
young AS (SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3)),
firsts AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.user_id, l.item_id, l.action_type ORDER BY l.log_seq) AS rn
    FROM user_log l WHERE l.user_id IN (SELECT user_id FROM young)) WHERE rn = 1),
merchants AS (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, seller_id ASC NULLS LAST) AS BIGINT) AS rank, seller_id AS id, cnt
  FROM (SELECT seller_id, count(*) AS cnt FROM firsts
        WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY seller_id)
  QUALIFY rank <= 100),
boards AS (
  SELECT 'top_items' AS board, * FROM items UNION ALL SELECT 'top_young_merchants', * FROM merchants)
SELECT board, 'compact' AS style, rank,
       CAST(rank AS VARCHAR) || ':' || coalesce(CAST(id AS VARCHAR), '') || ',' || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM boards
UNION ALL
SELECT board, 'spaced', rank,
       CAST(rank - 1 AS VARCHAR) || ': ' || coalesce(CAST(id AS VARCHAR), '') || ',' || chr(9) || CAST(cnt AS VARCHAR)
FROM boards
