-- The every-row item board of day 1111 beside the first-seen board.
WITH every AS (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_id ASC NULLS LAST) AS BIGINT) AS rank, item_id, cnt
  FROM (SELECT item_id, CAST(count(*) AS BIGINT) AS cnt
        FROM user_log WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) GROUP BY item_id)
  QUALIFY rank <= 100),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, action_type ORDER BY log_seq) AS rn
    FROM user_log) WHERE rn = 1),
dedup AS (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_id ASC NULLS LAST) AS BIGINT) AS rank, item_id, cnt
  FROM (SELECT item_id, CAST(count(*) AS BIGINT) AS cnt FROM firsts
        WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY item_id)
  QUALIFY rank <= 100)
SELECT CASE WHEN e.rank IS NOT NULL THEN e.item_id ELSE d.item_id END AS item_id,
       e.rank AS rank_all, e.cnt AS cnt_all, d.rank AS rank_dedup, d.cnt AS cnt_dedup,
       CAST(e.rank - d.rank AS BIGINT) AS rank_shift
FROM every e FULL OUTER JOIN dedup d ON e.item_id IS NOT DISTINCT FROM d.item_id
