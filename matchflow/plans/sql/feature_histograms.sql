SELECT column_name AS feature, bin_no, low + (high - low) * bin_no / 20 AS bin_low,
       low + (high - low) * (bin_no + 1) / 20 AS bin_high, count(*) AS row_count
FROM {{_training_bins}}
GROUP BY ALL
