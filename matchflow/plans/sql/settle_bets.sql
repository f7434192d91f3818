SELECT model_name, match_id, pick_id, prediction, outcome, winning_odd, cents / 100 AS payout
FROM {{_ledger}}
