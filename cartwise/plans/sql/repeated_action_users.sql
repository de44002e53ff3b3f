-- The 100 users with the most rows beyond their distinct (item, action, day) combinations.
WITH u AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(DISTINCT row(item_id, action_type, time_stamp)) AS BIGINT) AS n_distinct
  FROM user_log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_rows - n_distinct DESC, user_id) AS BIGINT) AS rank,
       user_id, n_rows, n_distinct, CAST(n_rows - n_distinct AS BIGINT) AS repeats
FROM u WHERE n_rows > n_distinct QUALIFY rank <= 100
