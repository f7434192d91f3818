WITH ranks AS (SELECT * FROM {{rank_to_date}} JOIN {{attach_season_ranks}} USING (match_id, host))
SELECT league, count(*) AS compared,
       count(*) FILTER (sign(home_score - away_score) = sign(a.season_rank - h.season_rank))
           AS final_hits,
       count(*) FILTER (sign(home_score - away_score) = sign(a.team_rank - h.team_rank))
           AS to_date_hits,
       (final_hits - to_date_hits) / compared AS leak
FROM match_results JOIN ranks h USING (match_id) JOIN ranks a USING (match_id)
WHERE h.host = 'home' AND a.host = 'away' AND h.team_rank IS NOT NULL AND a.team_rank IS NOT NULL
GROUP BY league
