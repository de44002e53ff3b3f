WITH days AS (
    SELECT strftime(day, '%m%d')::INT AS code, 1 + (row_number() OVER (ORDER BY day) - 1) // 7 AS week
    FROM generate_series(DATE '2001-05-11', DATE '2001-11-12', INTERVAL 1 DAY) AS t(day)
), active AS (
    SELECT DISTINCT seller_id AS merchant_id, user_id, week
    FROM user_log JOIN days ON code = time_stamp
    WHERE action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
), buyers AS (
    SELECT merchant_id, user_id, min(week) AS first_week FROM active GROUP BY ALL
), calendar AS (
    SELECT merchant_id, unnest(generate_series(min(first_week), 27)) AS week FROM buyers GROUP BY merchant_id
), states AS (
    SELECT c.merchant_id, c.week, b.first_week, a.user_id IS NOT NULL AS bought
    FROM calendar c JOIN buyers b ON b.merchant_id = c.merchant_id AND b.first_week <= c.week
    LEFT JOIN active a ON a.merchant_id = c.merchant_id AND a.user_id = b.user_id AND a.week = c.week
)
SELECT merchant_id, week::INT AS week, count(*) FILTER (first_week = week) AS new_buyers,
       count(*) FILTER (bought AND first_week < week) AS returning_buyers,
       count(*) FILTER (NOT bought) AS lapsed_buyers
FROM states GROUP BY merchant_id, week
