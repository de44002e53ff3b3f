-- One typed row per non-empty entry of each packed row.
WITH lists AS (
  SELECT *, list_filter(string_split(activity_log, '#'), lambda x: x <> '') AS l FROM packed_log),
flat AS (
  SELECT user_id, merchant_id, label, age_range, gender,
         unnest(l) AS entry, unnest(range(1, len(l) + 1)) AS pos
  FROM lists)
SELECT user_id, merchant_id, label,
       CASE WHEN regexp_full_match(age_range, '-?[0-9]+') THEN TRY_CAST(age_range AS INTEGER) END AS age_range,
       CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS INTEGER) END AS gender,
       CAST(pos AS INTEGER) AS entry_pos,
       TRY_CAST(string_split(entry, ':')[1] AS BIGINT) AS item_id,
       CASE WHEN len(string_split(entry, ':')) = 5 THEN TRY_CAST(string_split(entry, ':')[2] AS BIGINT) END AS cat_id,
       CASE WHEN len(string_split(entry, ':')) = 5 THEN TRY_CAST(string_split(entry, ':')[3] AS BIGINT) END AS brand_id,
       CASE WHEN len(string_split(entry, ':')) = 5 THEN TRY_CAST(string_split(entry, ':')[4] AS INTEGER) END AS time_stamp,
       CASE WHEN regexp_full_match(right(entry, 1), '[0-9]') THEN CAST(right(entry, 1) AS INTEGER) END AS action_type
FROM flat
