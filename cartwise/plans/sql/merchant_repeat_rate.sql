-- Per merchant, distinct labelled pairs and the share of repeat buyers.
SELECT merchant_id, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeaters,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT DISTINCT user_id, merchant_id, label FROM train_pairs) GROUP BY merchant_id
