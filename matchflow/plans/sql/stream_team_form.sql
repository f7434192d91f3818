WITH matches AS {{_played}},
     sides AS (
         SELECT *, row_number() OVER (ORDER BY league, season, team) AS match_id, 'home' AS host,
                DATE '9999-12-31' AS match_date
         FROM (SELECT DISTINCT league, season, team FROM {{_log}})
     )
SELECT league, season, team, wins + draws + losses AS played, points, last_date, l_points,
       l_wavg_points, l_wavg_goals, l_wavg_goals_sf, win_streak, loss_streak, draw_streak
FROM {{_form}}
