-- The numeric cells of the training table, one per row, with null for NaN.
SELECT match_id, league, winner, column_name, if(isnan(cell), NULL, cell) AS value,
       regexp_matches(column_name, '^(ht_|at_|._odd)') AS is_feature
FROM (
    SELECT match_id, league, winner, COLUMNS('^(season|ht_|at_)|_(score|odd|match_points)$')::DOUBLE
    FROM training_matches
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (match_id, league, winner))))
