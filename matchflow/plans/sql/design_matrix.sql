SELECT match_id, label,
       if(NOT isnan(COLUMNS('^(?:._odd|ht_.*|at_.*)')), COLUMNS('^(?:._odd|ht_.*|at_.*)'), -33)
           ::DOUBLE AS '\0',
       (ls_winner IS NULL)::DOUBLE AS ls_winner_missing,
       (ls_winner IS NOT DISTINCT FROM 'AWAY_TEAM')::DOUBLE AS ls_winner_away_team,
       (ls_winner IS NOT DISTINCT FROM 'DRAW')::DOUBLE AS ls_winner_draw,
       (ls_winner IS NOT DISTINCT FROM 'HOME_TEAM')::DOUBLE AS ls_winner_home_team
FROM training_matches JOIN {{holdout_split}} USING (match_id)
