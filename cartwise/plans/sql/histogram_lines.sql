-- Gender and age histograms as ('code', n) lines.
SELECT 'gender' AS histogram, '(''' || coalesce(CAST(gender AS VARCHAR), '') || ''', ' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM user_info GROUP BY gender
UNION ALL
SELECT 'age_range', '(''' || coalesce(CAST(age_range AS VARCHAR), '') || ''', ' || CAST(count(*) AS VARCHAR) || ')'
FROM user_info GROUP BY age_range
