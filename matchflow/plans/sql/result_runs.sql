WITH marked AS (
    SELECT *, points IS DISTINCT FROM lag(points) OVER (
               PARTITION BY league, season, team ORDER BY match_date, match_id
           ) AS starts_run
    FROM {{team_match_log}}
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (
               PARTITION BY league, season, team ORDER BY match_date, match_id
           )::INT AS run_no
    FROM marked
)
SELECT match_id, host, team, league, season,
       CASE points WHEN 3 THEN 'win' WHEN 1 THEN 'draw' ELSE 'loss' END AS outcome, run_no,
       row_number() OVER (
           PARTITION BY league, season, team, run_no ORDER BY match_date, match_id
       )::INT AS run_position
FROM numbered
