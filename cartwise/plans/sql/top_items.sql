-- Items with the most cart, purchase and favourite rows on day 1111, every row counted.
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_id ASC NULLS LAST) AS BIGINT) AS rank, item_id, cnt
FROM (SELECT item_id, CAST(count(*) AS BIGINT) AS cnt
      FROM user_log WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) GROUP BY item_id)
QUALIFY rank <= 100
