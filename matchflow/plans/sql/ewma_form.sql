SELECT match_id, host, team, l_wavg_points, l_wavg_goals, l_wavg_goals_sf FROM {{_archive_form}}
