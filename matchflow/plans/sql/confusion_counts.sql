WITH ledger AS {{_ledger}}
SELECT model_name, outcome, prediction, count(pick_id) AS picks
FROM (SELECT DISTINCT model_name FROM ledger)
CROSS JOIN (VALUES (0), (1), (2)) outcomes(outcome)
CROSS JOIN (VALUES (0), (1), (2)) predictions(prediction)
LEFT JOIN ledger USING (model_name, outcome, prediction)
GROUP BY ALL
