SELECT match_id, host, team, recent_matches, l_points, l_goals, l_goals_sf FROM {{_archive_form}}
