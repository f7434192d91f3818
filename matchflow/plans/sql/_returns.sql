-- The returns of the relation "ledger", grouped by its struct "bettor".
SELECT bettor.*, * EXCLUDE (bettor) FROM (
    SELECT bettor, count(*) AS bets, count(*) FILTER (prediction = outcome) AS bets_won,
           (100 * bets)::DOUBLE AS investment, sum(cents) / 100 AS payout,
           (sum(cents) - 10000 * bets) / 100 AS net_return,
           (sum(cents) - 10000 * bets) / (100 * bets) AS return_pct
    FROM ledger
    GROUP BY bettor
)
