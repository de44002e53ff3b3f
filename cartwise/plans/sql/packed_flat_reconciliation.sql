-- Per merchant, young day-1111 engagement from the packed log against the flat log of packed pairs.
WITH entries AS (
  SELECT p.merchant_id, e.entry
  FROM packed_log p, unnest(string_split(p.activity_log, '#')) AS e(entry)
  WHERE p.age_range IN ('1', '2', '3') AND e.entry <> ''),
packed AS (
  SELECT merchant_id,
         sum(CASE WHEN right(entry, 1) IN ('1', '2', '3') AND len(string_split(entry, ':')) = 5
                   AND TRY_CAST(string_split(entry, ':')[4] AS INTEGER) = 1111 THEN 1 ELSE 0 END) AS packed_cnt
  FROM entries GROUP BY merchant_id),
flat AS (
  SELECT l.seller_id AS merchant_id, count(*) AS flat_cnt
  FROM user_log l
  WHERE l.time_stamp = 1111 AND l.action_type IN (1, 2, 3)
    AND l.user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))
    AND EXISTS (SELECT 1 FROM packed_log p WHERE p.user_id = l.user_id AND p.merchant_id = l.seller_id)
  GROUP BY l.seller_id)
SELECT coalesce(p.merchant_id, f.merchant_id) AS merchant_id,
       CAST(coalesce(p.packed_cnt, 0) AS BIGINT) AS packed_cnt, CAST(coalesce(f.flat_cnt, 0) AS BIGINT) AS flat_cnt,
       CAST(coalesce(p.packed_cnt, 0) - coalesce(f.flat_cnt, 0) AS BIGINT) AS diff
FROM packed p FULL OUTER JOIN flat f ON p.merchant_id = f.merchant_id
WHERE coalesce(p.packed_cnt, 0) > 0 OR coalesce(f.flat_cnt, 0) > 0
