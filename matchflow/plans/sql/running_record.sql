WITH sides AS {{team_match_log}}, history AS (
    SELECT s.match_id, s.host, s.team, h.host AS venue, h.goals > h.goals_sf AS wins,
           h.goals = h.goals_sf AS draws, h.goals < h.goals_sf AS losses
    FROM sides s
    LEFT JOIN sides h ON h.league = s.league AND h.season = s.season AND h.team = s.team
                     AND h.match_date < s.match_date
)
SELECT match_id, host, team,
       sum(if(COLUMNS('wins|draws|losses'), 1, 0))::BIGINT AS '\0',
       sum(if(venue = 'home' AND COLUMNS('wins|draws|losses'), 1, 0))::BIGINT AS 'home_\0',
       sum(if(venue = 'away' AND COLUMNS('wins|draws|losses'), 1, 0))::BIGINT AS 'away_\0'
FROM history
GROUP BY match_id, host, team
