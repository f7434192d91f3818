SELECT match_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS row_weight
FROM {{holdout_split}}
WHERE NOT is_test
