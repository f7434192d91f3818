SELECT league, team, match_date, count(*) AS appearances, count(DISTINCT match_id) AS match_count,
       count(DISTINCT opponent) AS opponents, min(match_id) AS first_match_id,
       max(match_id) AS last_match_id
FROM (
    SELECT league, match_date, match_id, home_team AS team, away_team AS opponent FROM match_results
    UNION ALL
    SELECT league, match_date, match_id, away_team, home_team FROM match_results
)
GROUP BY league, team, match_date
HAVING count(*) > 1
