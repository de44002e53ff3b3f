-- Per item, users who carted it on day 1111 and those of them who did not buy it that day.
WITH u AS (
  SELECT item_id, user_id, max(CASE WHEN action_type = 1 THEN 1 ELSE 0 END) AS carted,
         max(CASE WHEN action_type = 2 THEN 1 ELSE 0 END) AS bought
  FROM user_log
  WHERE time_stamp = 1111 AND action_type IN (1, 2) AND item_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY item_id, user_id)
SELECT item_id, CAST(count(*) AS BIGINT) AS carting_users,
       CAST(count(*) FILTER (WHERE bought = 0) AS BIGINT) AS abandoning_users,
       (count(*) FILTER (WHERE bought = 0))::DOUBLE / count(*) AS abandonment_rate
FROM u WHERE carted = 1 GROUP BY item_id
