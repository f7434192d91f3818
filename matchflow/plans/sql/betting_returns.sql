WITH ledger AS (SELECT *, struct_pack(model_name) AS bettor FROM {{_ledger}})
SELECT * REPLACE (round_even(round(net_return * 100) / bets, 0) / 100 AS return_pct)
FROM {{_returns}}
