-- Items by non-click rows on day 1111 after keeping the first-arrived row per (user, item, action).
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, action_type ORDER BY log_seq) AS rn
    FROM user_log) WHERE rn = 1),
counts AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS cnt FROM firsts
  WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_id ASC NULLS LAST) AS BIGINT) AS rank, item_id, cnt
FROM counts QUALIFY rank <= 100
