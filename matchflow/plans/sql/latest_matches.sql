SELECT match_id, host, league, season, team, match_date,
       rank() OVER (PARTITION BY league, season, team ORDER BY match_date DESC)::INT AS recency,
       points, goals, goals_sf
FROM {{team_match_log}}
QUALIFY recency <= 3
