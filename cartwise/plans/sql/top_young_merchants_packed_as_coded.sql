-- Merchants by young users' packed entries under the as-coded rule: purchases and favourites
-- on any day, carts when the row's label field equals 1111.
WITH entries AS (
  SELECT p.merchant_id, p.label, e.entry
  FROM packed_log p, unnest(string_split(p.activity_log, '#')) AS e(entry)
  WHERE p.age_range IN ('1', '2', '3') AND e.entry <> ''),
counted AS (
  SELECT merchant_id,
         CASE WHEN right(entry, 1) IN ('2', '3') THEN 1
              WHEN right(entry, 1) = '1' AND label = 1111 THEN 1 ELSE 0 END AS hit
  FROM entries),
counts AS (
  SELECT merchant_id, CAST(sum(hit) AS BIGINT) AS cnt FROM counted GROUP BY merchant_id HAVING sum(hit) > 0)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, merchant_id ASC NULLS LAST) AS BIGINT) AS rank, merchant_id, cnt
FROM counts QUALIFY rank <= 100
