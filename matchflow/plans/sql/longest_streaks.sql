SELECT league, outcome, team, season, count(*)::INT AS run_length,
       arg_min(match_id, run_position) AS first_match_id, min(match_date) AS first_date,
       max(match_date) AS last_date
FROM {{result_runs}} JOIN match_results USING (match_id, league, season)
GROUP BY league, outcome, team, season, run_no
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY league, outcome)
