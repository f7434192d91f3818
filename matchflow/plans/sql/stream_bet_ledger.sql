WITH final_picks AS (
    SELECT * FROM model_picks
    QUALIFY row_number() OVER (
        PARTITION BY model_name, match_id ORDER BY picked_at DESC, pick_id DESC) = 1
), picks AS (
    SELECT *, [1, 0, 2][sign(home_score - away_score) + 2] AS outcome
    FROM final_picks LEFT JOIN {{merge_result_updates}} USING (match_id)
)
SELECT model_name, match_id, pick_id, prediction, update_id, outcome,
       CASE WHEN prediction IS NULL OR prediction NOT IN (0, 1, 2) THEN 'void'
            WHEN outcome IS NULL THEN 'open'
            WHEN prediction = outcome THEN 'won' ELSE 'lost' END AS status,
       if(status IN ('won', 'lost'), cents / 100, NULL) AS payout
FROM {{_paid}}
