WITH matches AS {{_played}}, sides AS {{_log}},
     side_features AS (
         SELECT f.*, r.team_rank AS rank, s.team_rank AS ls_rank
         FROM {{_form}} f
         JOIN {{_ranks_to_date}} r USING (match_id, host)
         LEFT JOIN {{_standings}} s
                ON s.league = f.league AND s.season = f.season - 1 AND s.team = f.team
     ),
     last_winners AS (SELECT match_id, ls_winner FROM {{_meetings}})
SELECT * FROM {{_feature_table}}
