WITH match_results AS (
    SELECT match_id, league, try_cast(trim(season, ' ')[:4] AS INT) AS season, day AS match_date,
           teams[1] AS home_team, teams[2] AS away_team,
           try_cast(split_part(result, ':', 1) AS INT) AS home_score,
           try_cast(split_part(result, ':', 2) AS INT) AS away_score,
           try_cast(replace(COLUMNS('^._odd$'), '-', '0') AS DOUBLE) AS '\0'
    FROM {{_checked}}
    WHERE reason IS NULL
)
SELECT * FROM {{_played}}
