WITH records AS (
    SELECT DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS request_date,
           * EXCLUDE (request_id, received_at, record_no, ls_winner)
    FROM {{parse_request_records}}
    JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
), sent AS (
    SELECT request_date, feature, if(isfinite(cell), cell, NULL) AS value
    FROM records UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (request_date))))
), both_sides AS (
    SELECT *, 1 AS is_sent FROM sent
    UNION ALL
    SELECT request_date, feature, value, 0
    FROM (SELECT DISTINCT request_date, feature FROM sent)
    JOIN {{_training_values}} ON column_name = feature
), gaps AS (
    SELECT *, abs(
        count(value) FILTER (is_sent = 1) OVER so_far
            / nullif(count(value) FILTER (is_sent = 1) OVER whole, 0)
        - count(value) FILTER (is_sent = 0) OVER so_far
            / nullif(count(value) FILTER (is_sent = 0) OVER whole, 0)
    ) AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY request_date, feature),
           so_far AS (PARTITION BY request_date, feature ORDER BY value)
)
SELECT request_date, feature, count(*) FILTER (is_sent = 1) AS records,
       count(*) FILTER (is_sent = 1 AND value IS NULL) AS missing,
       count(value) FILTER (is_sent = 0) AS train_values, max(gap) AS distance
FROM gaps
GROUP BY request_date, feature
