-- The relation "records" with the served model's three class scores and its pick.
SELECT * EXCLUDE (inputs, draw_weights, away_weights, home_weights),
       list_dot_product(inputs, draw_weights) AS draw_logit,
       list_dot_product(inputs, away_weights) AS away_logit,
       list_dot_product(inputs, home_weights) AS home_logit,
       CASE greatest(draw_logit, away_logit, home_logit)
           WHEN draw_logit THEN 0 WHEN away_logit THEN 1 ELSE 2 END AS pick,
       ['Draw', 'Away team wins', 'Home team wins'][pick + 1] AS pick_text
FROM (
    SELECT *, list_transform(
               [1, h_odd, d_odd, a_odd, ht_rank, ht_l_points, at_rank, at_l_points,
                at_l_wavg_points, at_l_wavg_goals, at_l_wavg_goals_sf, at_win_streak,
                (ls_winner = 'AWAY_TEAM')::INT, (ls_winner = 'HOME_TEAM')::INT],
               lambda x: if(NOT isnan(x), x, 0)
           ) AS inputs
    FROM records
), (
    SELECT list(w_draw ORDER BY feature_no) AS draw_weights,
           list(w_away ORDER BY feature_no) AS away_weights,
           list(w_home ORDER BY feature_no) AS home_weights
    FROM model_weights
)
