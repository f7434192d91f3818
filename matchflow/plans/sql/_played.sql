-- Matches with both scores and two different teams, with their winner and points.
SELECT match_id, league, season, match_date, home_team || ' - ' || away_team AS match_name,
       home_team, away_team,
       CASE WHEN home_score > away_score THEN 'HOME_TEAM'
            WHEN home_score < away_score THEN 'AWAY_TEAM' ELSE 'DRAW' END AS winner,
       home_score, away_score, h_odd, d_odd, a_odd,
       CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS h_match_points,
       CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS a_match_points
FROM match_results
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team
