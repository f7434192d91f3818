SELECT * FROM (
    SELECT match_id, league, unnest([
        if(winner <> CASE sign(home_score - away_score) WHEN 1 THEN 'HOME_TEAM'
                          WHEN -1 THEN 'AWAY_TEAM' ELSE 'DRAW' END, 'winner', NULL),
        if([h_match_points, a_match_points] <> CASE winner WHEN 'HOME_TEAM' THEN [3, 0]
               WHEN 'AWAY_TEAM' THEN [0, 3] ELSE [1, 1] END, 'match_points', NULL),
        if((h_odd >= 1 AND d_odd >= 1 AND a_odd >= 1 AND NOT isnan(h_odd + d_odd + a_odd))
           IS NOT TRUE, 'odds', NULL),
        if(ht_points <> 3 * ht_wins + ht_draws, 'ht_points', NULL),
        if(at_points <> 3 * at_wins + at_draws, 'at_points', NULL),
        if(len([s FOR s IN [ht_win_streak, ht_loss_streak, ht_draw_streak] IF s > 0]) > 1,
           'ht_streaks', NULL),
        if(len([s FOR s IN [at_win_streak, at_loss_streak, at_draw_streak] IF s > 0]) > 1,
           'at_streaks', NULL)
    ]) AS rule_name
    FROM training_matches
)
WHERE rule_name IS NOT NULL
