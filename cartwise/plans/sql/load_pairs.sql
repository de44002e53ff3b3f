-- Distinct labelled pairs (label 0 or 1) and distinct pairs to score, with a split column.
SELECT DISTINCT user_id, merchant_id, 'train' AS split, label FROM train_pairs WHERE label IN (0, 1)
UNION ALL
SELECT DISTINCT user_id, merchant_id, 'test' AS split, CAST(NULL AS INTEGER) AS label FROM test_pairs
