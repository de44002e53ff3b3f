-- Female and male profile rows and their ratio.
SELECT CAST(count(*) FILTER (WHERE gender = 0) AS BIGINT) AS female,
       CAST(count(*) FILTER (WHERE gender = 1) AS BIGINT) AS male,
       CASE WHEN count(*) FILTER (WHERE gender = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE gender = 0) / count(*) FILTER (WHERE gender = 1) END::DOUBLE AS ratio
FROM user_info
