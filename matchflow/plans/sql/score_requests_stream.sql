SELECT * FROM {{score_requests_batch}}
