-- Number of day-1111 buyers by how many merchants they bought from.
SELECT merchants, CAST(count(*) AS BIGINT) AS buyers FROM (
  SELECT user_id, CAST(count(DISTINCT seller_id) AS BIGINT) AS merchants FROM user_log
  WHERE time_stamp = 1111 AND action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY user_id)
GROUP BY merchants
