SELECT league, season, count(*) AS played,
       count(*) FILTER (winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (winner = 'DRAW') AS draws,
       count(*) FILTER (winner = 'AWAY_TEAM') AS away_wins,
       100 * home_wins / played AS home_pct, 100 * draws / played AS draw_pct,
       100 * away_wins / played AS away_pct
FROM {{_played}}
GROUP BY league, season
