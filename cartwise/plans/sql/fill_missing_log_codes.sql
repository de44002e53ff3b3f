WITH codes AS (
    SELECT item_id,
           CASE WHEN count(DISTINCT cat_id) = 1 THEN min(cat_id) END AS cat,
           CASE WHEN count(DISTINCT seller_id) = 1 THEN min(seller_id) END AS seller,
           CASE WHEN count(DISTINCT brand_id) = 1 THEN min(brand_id) END AS brand
    FROM user_log WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT log_seq, user_id, item_id, coalesce(cat_id, cat) AS cat_id, coalesce(seller_id, seller) AS seller_id,
       coalesce(brand_id, brand) AS brand_id, time_stamp, action_type
FROM user_log LEFT JOIN codes USING (item_id)
