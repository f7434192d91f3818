SELECT request_id, record_no, feature_no, feature, coalesce(sent, 0) AS input_value,
       sent IS NOT NULL AS supplied
FROM (
    SELECT * EXCLUDE (ls_winner), (ls_winner = 'AWAY_TEAM')::DOUBLE AS ls_winner_away_team,
           (ls_winner = 'HOME_TEAM')::DOUBLE AS ls_winner_home_team
    FROM {{parse_request_records}}
)
UNPIVOT INCLUDE NULLS (sent FOR feature IN (COLUMNS(* EXCLUDE (request_id, record_no))))
JOIN model_weights USING (feature)
