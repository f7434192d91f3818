WITH layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE training_matches)
), cells AS (
    SELECT *, if(data_type = 'double', nullif(try_cast(cell AS DOUBLE), 'NaN')::TEXT, cell) AS known
    FROM (SELECT COLUMNS(*)::TEXT FROM training_matches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN layout USING (column_name)
), counts AS (
    SELECT column_name, column_no, data_type, count(*) AS row_count,
           count(*) - count(known) AS "nulls", count(known) AS non_nulls
    FROM cells
    GROUP BY ALL
), correlations AS (
    SELECT feature AS column_name, max(correlation) FILTER (target = 'winner_h') AS corr_home,
           max(correlation) FILTER (target = 'winner_a') AS corr_away,
           max(correlation) FILTER (target = 'winner_d') AS corr_draw
    FROM {{outcome_correlations}}
    GROUP BY feature
)
SELECT counts.*, column_name IN (SELECT feature FROM model_weights) AS in_model, mean, min_value,
       max_value, corr_home, corr_away, corr_draw
FROM counts
LEFT JOIN {{describe_features}} USING (column_name)
LEFT JOIN correlations USING (column_name)
