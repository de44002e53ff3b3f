WITH days AS (
    SELECT strftime(day, '%m%d')::INT AS code, day::DATE AS day
    FROM generate_series(DATE '2001-05-11', DATE '2001-11-12', INTERVAL 1 DAY) AS t(day)
), bought AS (
    SELECT DISTINCT seller_id AS merchant_id, user_id, day
    FROM user_log JOIN days ON code = time_stamp
    WHERE action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
), numbered AS (
    SELECT *, lead(day) OVER w AS next_day, row_number() OVER w AS n
    FROM bought WINDOW w AS (PARTITION BY merchant_id, user_id ORDER BY day)
), waits AS (
    SELECT merchant_id, next_day IS NOT NULL AS repeated, coalesce(next_day, DATE '2001-11-12') - day AS days
    FROM numbered WHERE n = 1
), rows AS (
    SELECT r.merchant_id, r.days, count(*) FILTER (w.repeated AND w.days = r.days) AS repeaters, count(*) AS at_risk
    FROM (SELECT DISTINCT merchant_id, days FROM waits WHERE repeated) r
    JOIN waits w ON w.merchant_id = r.merchant_id AND w.days >= r.days
    GROUP BY ALL
)
SELECT merchant_id, days::INT AS days, repeaters, at_risk,
       1 - product(1 - repeaters / at_risk) OVER (PARTITION BY merchant_id ORDER BY days) AS repeat_share
FROM rows
