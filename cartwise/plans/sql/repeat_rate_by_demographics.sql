-- Share of repeat buyers among distinct labelled pairs, by the users' age bucket and gender.
SELECT i.age_range, i.gender, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE t.label = 1) AS BIGINT) AS repeaters,
       (count(*) FILTER (WHERE t.label = 1))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT DISTINCT user_id, merchant_id, label FROM train_pairs) t JOIN user_info i ON i.user_id = t.user_id
GROUP BY 1, 2
