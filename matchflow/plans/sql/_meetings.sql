-- For each home row of the relation "sides", the pair's latest earlier row of "matches".
SELECT s.match_id, h.match_id AS last_match_id, h.match_date AS last_date,
       CASE h.points WHEN 3 THEN 'HOME_TEAM' WHEN 1 THEN 'DRAW' WHEN 0 THEN 'AWAY_TEAM'
       END AS ls_winner,
       m.winner AS ls_winner_as_coded
FROM sides s
LEFT JOIN {{_log}} h
       ON h.league = s.league AND h.team = s.team AND h.opponent = s.opponent
      AND h.match_date < s.match_date
LEFT JOIN matches m ON m.match_id = h.match_id
WHERE s.host = 'home'
QUALIFY row_number() OVER (PARTITION BY s.match_id ORDER BY h.match_date DESC, h.match_id DESC) = 1
