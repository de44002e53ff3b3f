-- Per item, season rows per action, distinct buyers and purchases per click.
SELECT item_id,
       CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourites,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
       CASE WHEN count(*) FILTER (WHERE action_type = 0) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action_type = 2))::DOUBLE / count(*) FILTER (WHERE action_type = 0) END
         AS purchase_rate
FROM user_log WHERE item_id IS NOT NULL GROUP BY item_id
