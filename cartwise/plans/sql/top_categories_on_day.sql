-- Categories with the most cart, purchase and favourite rows on day 1111.
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, cat_id) AS BIGINT) AS rank, cat_id, cnt
FROM (SELECT cat_id, CAST(count(*) AS BIGINT) AS cnt FROM user_log
      WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND cat_id IS NOT NULL GROUP BY cat_id)
QUALIFY rank <= 100
