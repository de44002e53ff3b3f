-- Profile rows per age bucket, NULL its own group.
SELECT age_range, CAST(count(*) AS BIGINT) AS cnt FROM user_info GROUP BY age_range
