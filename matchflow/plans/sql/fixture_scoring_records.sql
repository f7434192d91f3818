WITH sides AS {{_fixture_sides}}, matches AS {{_played}},
     teams AS (SELECT * FROM {{_form}} JOIN {{_ranks_to_date}} USING (match_id, host, team))
SELECT match_id, h_odd, d_odd, a_odd, h.team_rank AS ht_rank, h.l_points AS ht_l_points,
       a.team_rank AS at_rank, a.l_points AS at_l_points, a.l_wavg_points AS at_l_wavg_points,
       a.l_wavg_goals AS at_l_wavg_goals, a.l_wavg_goals_sf AS at_l_wavg_goals_sf,
       a.win_streak::INT AS at_win_streak, ls_winner
FROM match_results
JOIN teams h USING (match_id)
JOIN teams a USING (match_id)
JOIN {{_meetings}} USING (match_id)
WHERE h.host = 'home' AND a.host = 'away'
