WITH decided AS (
    SELECT *, CASE winner WHEN 'HOME_TEAM' THEN 2 WHEN 'AWAY_TEAM' THEN 1 ELSE 0 END AS outcome
    FROM {{_played}}
), picks AS (
    SELECT *, 'always_home' AS strategy, 2 AS prediction FROM decided
    UNION ALL
    SELECT *, 'lowest_odd',
           CASE least(h_odd, d_odd, a_odd) WHEN h_odd THEN 2 WHEN a_odd THEN 1 ELSE 0 END
    FROM decided
    WHERE h_odd > 0 AND d_odd > 0 AND a_odd > 0 AND NOT isnan(h_odd + d_odd + a_odd)
), ledger AS (SELECT *, struct_pack(league, strategy) AS bettor FROM {{_paid}})
SELECT *, bets_won / bets AS accuracy FROM {{_returns}}
