-- The as-coded features of the relation "typed", which holds each score as text too.
WITH decided AS (
         SELECT * EXCLUDE (home_text, away_text) REPLACE (
             CASE WHEN home_text > away_text THEN 'HOME_TEAM'
                  WHEN home_text < away_text THEN 'AWAY_TEAM' ELSE 'DRAW' END AS winner)
         FROM typed
     ),
     matches AS (
         SELECT * REPLACE (
             CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS h_match_points,
             CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS a_match_points)
         FROM decided
     ),
     sides AS {{_log}}, standings AS {{_standings}},
     side_features AS (
         SELECT f.* REPLACE (coded_l_points AS l_points, coded_l_goals AS l_goals,
                             coded_l_goals_sf AS l_goals_sf),
                this.team_rank AS rank, s.team_rank AS ls_rank
         FROM {{_form}} f
         JOIN standings this USING (league, season, team)
         LEFT JOIN standings s
                ON s.league = f.league AND s.season = f.season - 1 AND s.team = f.team
     ),
     last_winners AS (SELECT match_id, ls_winner_as_coded AS ls_winner FROM {{_meetings}})
SELECT * FROM {{_feature_table}}
