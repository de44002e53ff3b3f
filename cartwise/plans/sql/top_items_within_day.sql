-- Items by distinct (user, action) among their non-click rows of day 1111.
WITH counts AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS cnt FROM (
    SELECT DISTINCT item_id, user_id, action_type FROM user_log
    WHERE time_stamp = 1111 AND action_type IS DISTINCT FROM 0)
  GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_id ASC NULLS LAST) AS BIGINT) AS rank, item_id, cnt
FROM counts QUALIFY rank <= 100
