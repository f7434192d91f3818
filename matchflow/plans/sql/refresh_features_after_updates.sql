WITH merged AS MATERIALIZED {{merge_result_updates}}
SELECT * FROM (
    WITH match_results AS (SELECT * FROM merged)
    SELECT * FROM {{build_prematch_feature_table}}
)
