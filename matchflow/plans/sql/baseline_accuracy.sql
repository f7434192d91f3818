SELECT model_name, count(*) AS picks, avg((prediction = outcome)::INT) AS accuracy,
       avg((outcome = 2)::INT) AS home_accuracy, 1 / 3 AS random_accuracy,
       accuracy > home_accuracy AS beats_home, accuracy > random_accuracy AS beats_random
FROM {{_ledger}}
GROUP BY model_name
