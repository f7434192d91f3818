WITH cells AS (SELECT * FROM {{_training_values}} WHERE is_feature)
SELECT a.column_name AS feature_a, b.column_name AS feature_b,
       count(a.value + b.value) AS row_count,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (match_id)
WHERE a.column_name < b.column_name
GROUP BY a.column_name, b.column_name
