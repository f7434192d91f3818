SELECT league, season, team, match_date, host, count(*) AS played, sum(points)::BIGINT AS points,
       sum(goals)::BIGINT AS goals, sum(goals_sf)::BIGINT AS goals_sf,
       sum(goals - goals_sf)::BIGINT AS goals_df
FROM {{team_match_log}}
GROUP BY ALL
