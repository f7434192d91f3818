SELECT match_id, host, team, win_streak, loss_streak, draw_streak FROM {{_archive_form}}
