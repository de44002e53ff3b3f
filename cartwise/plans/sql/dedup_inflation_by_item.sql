-- Per item, day-1111 non-click counts: every row, within-day distinct (user, action), first-seen.
WITH day_rows AS (
  SELECT * FROM user_log WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0),
base AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS cnt_all,
         CAST(count(DISTINCT row(user_id, action_type)) AS BIGINT) AS cnt_within_day
  FROM day_rows GROUP BY item_id),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, action_type ORDER BY log_seq) AS rn
    FROM user_log) WHERE rn = 1),
fs AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS cnt FROM firsts
  WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0 GROUP BY item_id)
SELECT b.item_id, b.cnt_all, b.cnt_within_day, CAST(coalesce(fs.cnt, 0) AS BIGINT) AS cnt_first_seen,
       CAST(b.cnt_all - coalesce(fs.cnt, 0) AS BIGINT) AS inflation
FROM base b LEFT JOIN fs ON b.item_id IS NOT DISTINCT FROM fs.item_id
