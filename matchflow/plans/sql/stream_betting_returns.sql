SELECT * FROM {{betting_returns}}
