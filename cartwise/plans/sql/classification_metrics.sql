-- Accuracy and label-weighted precision, recall and F1 of the rule purchase >= 2 predicts 1.
WITH act AS (
  SELECT user_id, seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS lognum,
         CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS click,
         CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS shoppingcart,
         CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchase,
         CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favorite,
         CAST(count(DISTINCT row(item_id)) AS BIGINT) AS itemNum,
         CAST(count(DISTINCT row(cat_id)) AS BIGINT) AS catNum,
         CAST(count(DISTINCT row(time_stamp)) AS BIGINT) AS dayNum
  FROM user_log WHERE user_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY user_id, seller_id),
tf AS (
SELECT t.user_id, t.merchant_id, t.label, nullif(i.age_range, 0) AS age_range, nullif(i.gender, 2) AS gender,
       a.lognum, a.click, a.shoppingcart, a.purchase, a.favorite, a.itemNum, a.catNum, a.dayNum
FROM train_pairs t
JOIN user_info i ON i.user_id = t.user_id
JOIN act a ON a.user_id = t.user_id AND a.merchant_id = t.merchant_id
WHERE nullif(i.age_range, 0) IS NOT NULL AND nullif(i.gender, 2) IS NOT NULL),
p AS (SELECT label, CASE WHEN purchase >= 2 THEN 1 ELSE 0 END AS prediction FROM tf),
per_class AS (
  SELECT c.label AS c, count(*) AS n_c, count(*) FILTER (WHERE p.prediction = p.label) AS tp,
         (SELECT count(*) FROM p q WHERE q.prediction = c.label) AS p_c
  FROM (SELECT DISTINCT label FROM p) c JOIN p ON p.label = c.label GROUP BY c.label),
m AS (
  SELECT *, CASE WHEN p_c = 0 THEN 0.0 ELSE tp::DOUBLE / p_c END AS prec, tp::DOUBLE / n_c AS rec FROM per_class),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM m)
SELECT CAST(coalesce(sum(n_c), 0) AS BIGINT) AS n, sum(tp)::DOUBLE / sum(n_c) AS accuracy,
       sum(n_c * prec) / sum(n_c) AS weighted_precision, sum(n_c * rec) / sum(n_c) AS weighted_recall,
       sum(n_c * f1) / sum(n_c) AS weighted_f1
FROM f
