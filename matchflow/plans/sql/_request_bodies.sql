-- Each distinct request with its status, and its records if it is ok.
SELECT request_id,
       CASE WHEN regexp_replace(coalesce(body, ''), '[ \t\r\n]', '', 'g') IN ('', '{}', '[]')
                THEN 'empty'
            WHEN members IS NULL THEN 'invalid'
            WHEN list_bool_and([coalesce(json_type(m), '') = 'OBJECT' FOR m IN members]) THEN 'ok'
            ELSE 'wrong_shape'
       END AS status,
       if(status = 'ok', members, []) AS objects
FROM (
    SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
                   WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                   ELSE [body::JSON] END AS members
    FROM (SELECT DISTINCT request_id, body FROM score_requests)
)
