SELECT *, row_number() OVER (
           PARTITION BY target ORDER BY correlation DESC NULLS LAST, feature
       )::INT AS feature_rank
FROM (
    SELECT target, column_name AS feature, count(value) AS row_count,
           nullif(corr(value, (winner = outcome)::INT), 'NaN'::DOUBLE) AS correlation
    FROM {{_training_values}},
         (VALUES ('winner_h', 'HOME_TEAM'), ('winner_a', 'AWAY_TEAM'), ('winner_d', 'DRAW'))
         targets(target, outcome)
    WHERE is_feature
    GROUP BY target, column_name
)
