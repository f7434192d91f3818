SELECT league, season, team, host, count(*) AS played, sum(points)::BIGINT AS points,
       sum(goals)::BIGINT AS goals, sum(goals_sf)::BIGINT AS goals_sf
FROM {{team_match_log}}
GROUP BY ALL
