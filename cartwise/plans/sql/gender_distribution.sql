-- Profile rows per gender code, NULL its own group.
SELECT gender, CAST(count(*) AS BIGINT) AS cnt FROM user_info GROUP BY gender
