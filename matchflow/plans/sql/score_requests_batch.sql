WITH records AS {{parse_request_records}}
SELECT request_id, record_no, coalesce(COLUMNS('^(?:._odd|ht_.*|at_.*)'), 0) AS '\0',
       (ls_winner IS NOT DISTINCT FROM 'AWAY_TEAM')::DOUBLE AS ls_winner_away_team,
       (ls_winner IS NOT DISTINCT FROM 'HOME_TEAM')::DOUBLE AS ls_winner_home_team,
       pick_text AS prediction
FROM {{_scores}}
