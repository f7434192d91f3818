WITH typed AS (
         SELECT *, home_score::TEXT AS home_text, away_score::TEXT AS away_text FROM {{_played}}
     ),
     tables AS (
         SELECT 'as_coded' AS definitions, * FROM {{_as_coded_features}}
         UNION ALL
         SELECT 'prematch', * FROM {{build_prematch_feature_table}}
     ),
     cells AS (
         FROM (SELECT definitions, match_id, COLUMNS('^(ht_|at_|ls_winner)')::TEXT FROM tables)
         UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (definitions, match_id))))
     ),
     gaps AS (
         SELECT feature, abs(try_cast(a.cell AS DOUBLE) - try_cast(p.cell AS DOUBLE)) AS gap,
                coalesce(gap > 0.000001, a.cell IS DISTINCT FROM p.cell) AS differs
         FROM cells a JOIN cells p USING (match_id, feature)
         WHERE a.definitions = 'as_coded' AND p.definitions = 'prematch'
     )
SELECT feature, count(*) AS compared, count(*) FILTER (differs) AS differing,
       max(gap) FILTER (differs) AS max_gap
FROM gaps
GROUP BY feature
