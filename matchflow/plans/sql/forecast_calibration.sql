WITH records AS (
    SELECT * FROM training_matches JOIN {{holdout_split}} USING (match_id)
    WHERE h_odd > 0 AND d_odd > 0 AND a_odd > 0 AND NOT isnan(h_odd + d_odd + a_odd)
), weighed AS (
    SELECT 'market' AS forecaster, label, [1 / d_odd, 1 / a_odd, 1 / h_odd] AS weights FROM records
    UNION ALL
    SELECT 'model', label, [exp(logit - greatest(draw_logit, away_logit, home_logit))
                            FOR logit IN [draw_logit, away_logit, home_logit]]
    FROM {{_scores}}
), forecasts AS (
    SELECT forecaster, label, unnest([0, 1, 2]) AS outcome, unnest(weights) / list_sum(weights) AS p
    FROM weighed
)
SELECT forecaster, outcome, least(floor(10 * p + 1e-9), 9)::INT AS bin_no, count(*) AS matches,
       count(*) FILTER (label = outcome) AS hits, hits / matches AS hit_rate,
       avg(p) AS mean_probability, avg((p - (label = outcome)::INT) ** 2) AS brier_score
FROM forecasts
GROUP BY forecaster, outcome, bin_no
