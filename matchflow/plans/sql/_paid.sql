-- The relation "picks", with a prediction, an outcome and odds, and what each pays in cents.
SELECT *, [d_odd, a_odd, h_odd][outcome + 1] AS odd, if(isnan(odd), NULL, odd) AS winning_odd,
       if(prediction = outcome, coalesce(round(winning_odd * 10000), 0), 0)::BIGINT AS cents
FROM picks
