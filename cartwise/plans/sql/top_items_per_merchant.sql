-- Each merchant's 10 items with the most engagement rows on day 1111.
SELECT merchant_id, rank, item_id, cnt FROM (
  SELECT seller_id AS merchant_id, item_id, CAST(count(*) AS BIGINT) AS cnt,
         CAST(row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, item_id) AS BIGINT) AS rank
  FROM user_log
  WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND seller_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY seller_id, item_id)
WHERE rank <= 10
