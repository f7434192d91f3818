WITH records AS (
    SELECT request_id, generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS record
    FROM {{_request_bodies}}
), fields AS (
    SELECT request_id, record_no, unnest(json_transform(record, '{
        "h_odd": "JSON", "d_odd": "JSON", "a_odd": "JSON", "ht_rank": "JSON", "ht_l_points": "JSON",
        "at_rank": "JSON", "at_l_points": "JSON", "at_l_wavg_points": "JSON",
        "at_l_wavg_goals": "JSON", "at_l_wavg_goals_sf": "JSON", "at_win_streak": "JSON",
        "ls_winner": "JSON"}'))
    FROM records
)
SELECT request_id, record_no,
       try_cast(COLUMNS(* EXCLUDE (request_id, record_no, ls_winner))::TEXT AS DOUBLE),
       if(json_type(ls_winner) = 'VARCHAR', ls_winner ->> '$', NULL) AS ls_winner
FROM fields
