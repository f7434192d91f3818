-- The league tables of the relation "matches".
SELECT *, row_number() OVER (
           PARTITION BY league, season ORDER BY points DESC, goals_df DESC, goals DESC, team
       )::INT AS team_rank
FROM (
    SELECT league, season, team, count(*) AS played, sum(points)::BIGINT AS points,
           sum(goals)::BIGINT AS goals, sum(goals_sf)::BIGINT AS goals_sf,
           sum(goals - goals_sf)::BIGINT AS goals_df
    FROM {{_log}}
    GROUP BY league, season, team
)
