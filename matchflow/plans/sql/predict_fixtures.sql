WITH records AS {{fixture_scoring_records}}
SELECT match_id, league, match_date, home_team, away_team,
       1 / (1 + exp(away_logit - draw_logit) + exp(home_logit - draw_logit)) AS p_draw,
       1 / (1 + exp(draw_logit - away_logit) + exp(home_logit - away_logit)) AS p_away,
       1 / (1 + exp(draw_logit - home_logit) + exp(away_logit - home_logit)) AS p_home,
       pick_text AS prediction, [m.d_odd, m.a_odd, m.h_odd][pick + 1] AS picked_odd
FROM {{_scores}} JOIN match_results m USING (match_id)
