SELECT * FROM training_matches ORDER BY match_id LIMIT 5
