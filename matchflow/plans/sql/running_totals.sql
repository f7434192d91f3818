WITH sides AS {{team_match_log}}, history AS (
    SELECT s.match_id, s.host, s.team, h.host AS venue, h.points, h.goals, h.goals_sf
    FROM sides s
    LEFT JOIN sides h ON h.league = s.league AND h.season = s.season AND h.team = s.team
                     AND h.match_date < s.match_date
)
SELECT match_id, host, team,
       coalesce(sum(COLUMNS('points|goals.*')), 0)::BIGINT AS '\0',
       sum(if(venue = 'home', COLUMNS('points|goals.*'), 0))::BIGINT AS 'home_\0',
       sum(if(venue = 'away', COLUMNS('points|goals.*'), 0))::BIGINT AS 'away_\0'
FROM history
GROUP BY match_id, host, team
