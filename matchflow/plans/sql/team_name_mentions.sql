WITH teams AS (
    SELECT league, home_team AS team FROM match_results
    UNION
    SELECT league, away_team FROM match_results
), others AS (
    SELECT league, t.team, count(*) FILTER (contains(o.team, t.team)) - 1 AS other_teams
    FROM teams t JOIN teams o USING (league)
    GROUP BY league, t.team
)
SELECT league, team,
       count(*) FILTER (contains(home_team, team) OR contains(away_team, team)) AS mentions,
       count(*) FILTER (team IN (home_team, away_team)) AS own_matches,
       mentions - own_matches AS false_mentions, other_teams
FROM others JOIN match_results USING (league)
GROUP BY league, team, other_teams
