WITH typed AS (
    SELECT c.*, split_part(score, ':', 1) AS home_text, split_part(score, ':', 2) AS away_text
    FROM {{clean_matches}} c
    JOIN (SELECT DISTINCT match_id, trim(result, ' ') AS score FROM scraped_matches)
    USING (match_id)
)
SELECT * FROM {{_as_coded_features}}
