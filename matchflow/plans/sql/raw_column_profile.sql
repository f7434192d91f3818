SELECT league, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR cell = '') AS missing,
       count(*) FILTER (cell <> '') AS present
FROM scraped_matches
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (match_id, league))))
GROUP BY league, column_name
