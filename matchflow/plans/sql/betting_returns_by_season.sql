WITH ledger AS (SELECT *, struct_pack(model_name, league, season) AS bettor FROM {{_ledger}})
SELECT *, round(sum(net_return) OVER (PARTITION BY model_name, league ORDER BY season), 2)
           AS running_return
FROM {{_returns}}
