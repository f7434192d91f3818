SELECT column_name, class_value, count(*) AS row_count,
       round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name), 0) / 100
           AS share_pct
FROM (SELECT winner, ls_winner FROM training_matches)
UNPIVOT (class_value FOR column_name IN (winner, ls_winner))
GROUP BY column_name, class_value
