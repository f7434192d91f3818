SELECT match_id, CASE winner WHEN 'HOME_TEAM' THEN 2 WHEN 'AWAY_TEAM' THEN 1 ELSE 0 END AS label,
       md5('101:' || match_id) < '3333' AS is_test
FROM training_matches
