SELECT * FROM {{clean_matches}}
UNION ALL BY NAME
SELECT match_id, league, reason FROM {{rejected_matches}}
