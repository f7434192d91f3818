WITH matches AS {{_played}}
SELECT * FROM {{_standings}}
