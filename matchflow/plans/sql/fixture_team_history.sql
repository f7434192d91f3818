SELECT f.match_id AS fixture_id, f.host, team,
       row_number() OVER (
           PARTITION BY f.match_id, f.host ORDER BY h.match_date, h.match_id
       )::INT AS match_no,
       h.match_id, h.match_date, h.host AS past_host, h.points, h.goals, h.goals_sf
FROM {{_fixture_sides}} f JOIN {{team_match_log}} h USING (league, season, team)
WHERE h.match_date < f.match_date
