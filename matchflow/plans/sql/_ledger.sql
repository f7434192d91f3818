-- Every outside model's final, usable pick on a match with a result, and what it pays.
WITH final_picks AS (
    SELECT * FROM model_picks
    QUALIFY row_number() OVER (
        PARTITION BY model_name, match_id ORDER BY picked_at DESC, pick_id DESC) = 1
), picks AS (
    SELECT *, CASE sign(home_score - away_score) WHEN 1 THEN 2 WHEN -1 THEN 1 ELSE 0 END AS outcome
    FROM final_picks JOIN match_results USING (match_id)
    WHERE prediction IN (0, 1, 2) AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT * FROM {{_paid}}
