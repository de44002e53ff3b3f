-- One row per user whose rows all agree and carry possible codes.
SELECT user_id, any_value(age_range) AS age_range, any_value(gender) AS gender
FROM user_info GROUP BY user_id
HAVING count(DISTINCT row(age_range, gender)) = 1
   AND bool_and((age_range IS NULL OR age_range BETWEEN 0 AND 8) AND (gender IS NULL OR gender BETWEEN 0 AND 2))
