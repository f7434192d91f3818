SELECT *, NULL::BIGINT AS update_id, 'kept' AS merge_action
FROM match_results ANTI JOIN result_updates USING (match_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at),
       if(match_id IN (SELECT match_id FROM match_results), 'updated', 'inserted') AS merge_action
FROM result_updates
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY issued_at DESC, update_id DESC) = 1
