-- For each row of the relation "sides", its team's place in the table of the earlier "matches".
WITH tables AS (
    SELECT league, season, d.match_date, team, row_number() OVER (
               PARTITION BY league, season, d.match_date
               ORDER BY sum(points) DESC, sum(goals - goals_sf) DESC, sum(goals) DESC, team
           )::INT AS team_rank
    FROM (SELECT DISTINCT league, season, match_date FROM sides) d
    JOIN {{_log}} h USING (league, season)
    WHERE h.match_date < d.match_date
    GROUP BY league, season, d.match_date, team
), sizes AS (
    SELECT league, season, match_date, count(*)::INT AS teams FROM tables GROUP BY ALL
)
SELECT match_id, host, team, team_rank, coalesce(teams, 0) AS teams_ranked
FROM sides
LEFT JOIN tables USING (league, season, match_date, team)
LEFT JOIN sizes USING (league, season, match_date)
