SELECT match_id, nullif(COLUMNS(* EXCLUDE (match_id)), '') AS '\0' FROM scraped_matches
