SELECT match_id, host, team, last_date, days_ls_match FROM {{_archive_form}}
