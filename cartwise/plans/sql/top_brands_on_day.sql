-- Brands with the most cart, purchase and favourite rows on day 1111.
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, brand_id) AS BIGINT) AS rank, brand_id, cnt
FROM (SELECT brand_id, CAST(count(*) AS BIGINT) AS cnt FROM user_log
      WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND brand_id IS NOT NULL GROUP BY brand_id)
QUALIFY rank <= 100
