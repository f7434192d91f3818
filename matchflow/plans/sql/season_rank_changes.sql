WITH this AS (SELECT league, season, team, team_rank FROM {{season_standings}}),
     previous AS (SELECT league, season + 1 AS season, team, team_rank AS ls_rank FROM this),
     compared AS (SELECT league, season FROM this INTERSECT SELECT league, season FROM previous)
SELECT league, season, team,
       CASE WHEN ls_rank IS NULL THEN 'joined' WHEN team_rank IS NULL THEN 'left'
            ELSE 'stayed' END AS movement,
       team_rank, ls_rank, ls_rank - team_rank AS places_gained
FROM (SELECT * FROM this FULL JOIN previous USING (league, season, team))
JOIN compared USING (league, season)
