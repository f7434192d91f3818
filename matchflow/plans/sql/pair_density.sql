WITH bins AS {{_training_bins}}
SELECT a.column_name AS feature_a, b.column_name AS feature_b, a.bin_no AS bin_a, b.bin_no AS bin_b,
       count(*) AS row_count
FROM bins a JOIN bins b USING (match_id)
WHERE a.column_name < b.column_name
GROUP BY ALL
