-- The relation "matches" with the "side_features" of both teams and the "last_winners".
WITH ordered AS (
    SELECT match_id, host, rank, ls_rank, days_ls_match, points, l_points, l_wavg_points, goals,
           l_goals, l_wavg_goals, goals_sf, l_goals_sf, l_wavg_goals_sf, wins, draws, losses,
           win_streak, loss_streak, draw_streak
    FROM side_features
)
SELECT * FROM matches
JOIN (SELECT match_id, COLUMNS(* EXCLUDE (match_id, host)) AS 'ht_\0'
      FROM ordered WHERE host = 'home') USING (match_id)
JOIN (SELECT match_id, COLUMNS(* EXCLUDE (match_id, host)) AS 'at_\0'
      FROM ordered WHERE host = 'away') USING (match_id)
JOIN last_winners USING (match_id)
