-- Both teams' sides of each row of the relation "matches".
SELECT match_id, 'home' AS host, league, season, match_date, home_team AS team,
       away_team AS opponent, h_match_points AS points, home_score AS goals, away_score AS goals_sf
FROM matches
UNION ALL
SELECT match_id, 'away', league, season, match_date, away_team, home_team, a_match_points,
       away_score, home_score
FROM matches
