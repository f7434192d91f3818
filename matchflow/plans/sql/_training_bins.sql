-- Each present cell of the training table with its column's extremes and its bin of 20.
SELECT match_id, column_name, min(value) OVER whole AS low, max(value) OVER whole AS high,
       if(high = low, 0, least(floor(20 * (value - low) / (high - low)), 19))::INT AS bin_no
FROM {{_training_values}}
WHERE value IS NOT NULL AND column_name IN (SELECT feature FROM model_weights)
WINDOW whole AS (PARTITION BY column_name)
