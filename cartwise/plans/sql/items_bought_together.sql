WITH baskets AS (
    SELECT DISTINCT user_id, time_stamp, item_id
    FROM user_log
    WHERE action_type = 2 AND user_id IS NOT NULL AND item_id IS NOT NULL AND time_stamp IS NOT NULL
), pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets
    FROM baskets a JOIN baskets b USING (user_id, time_stamp)
    WHERE a.item_id <> b.item_id
    GROUP BY 1, 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id) AS rank,
       other_item_id, baskets
FROM pairs
QUALIFY rank <= 10
