WITH records AS (SELECT * FROM training_matches JOIN {{holdout_split}} USING (match_id)),
     picks AS (SELECT *, pick AS prediction, label AS outcome FROM {{_scores}}),
     ledger AS (SELECT *, struct_pack(season) AS bettor FROM {{_paid}})
SELECT *, bets_won / bets AS accuracy FROM {{_returns}}
