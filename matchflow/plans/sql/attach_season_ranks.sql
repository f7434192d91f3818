WITH standings AS {{season_standings}}
SELECT match_id, host, l.team, this.team_rank AS season_rank, previous.team_rank AS ls_rank
FROM {{team_match_log}} l
JOIN standings this USING (league, season, team)
LEFT JOIN standings previous
       ON previous.league = l.league AND previous.season = l.season - 1 AND previous.team = l.team
