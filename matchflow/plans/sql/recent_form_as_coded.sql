SELECT match_id, host, team, coded_l_points AS l_points, coded_l_goals AS l_goals,
       coded_l_goals_sf AS l_goals_sf
FROM {{_archive_form}}
