SELECT * EXCLUDE (day, teams, bad_odds) FROM {{_checked}} WHERE reason IS NOT NULL
