WITH matches AS {{_played}}, sides AS {{_log}}
SELECT * FROM {{_meetings}}
