-- The distinct scraped rows with their date, and the first field that cannot be read.
WITH dated AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_matches(match_date, '0000') THEN NULL
                WHEN regexp_full_match(match_date, ' *(\d\d? [A-Za-z]{3} \d{4}|\d{4}-\d\d-\d\d) *')
                THEN try_strptime(trim(match_date, ' '), ['%d %b %Y', '%Y-%m-%d'])::DATE
           END AS day,
           string_split(match_name, ' - ') AS teams,
           list_transform([h_odd, d_odd, a_odd], lambda odd: NOT regexp_full_match(
               replace(coalesce(odd, ''), '-', '0'), ' *(\+?\d+(\.\d+)?)? *')) AS bad_odds
    FROM scraped_matches
)
SELECT *,
       CASE WHEN regexp_full_match(season, '(?s) *\d{4}(/.*| *)') IS NOT TRUE THEN 'season'
            WHEN day IS NULL THEN 'match_date'
            WHEN (len(teams) = 2 AND teams[1] <> teams[2] AND NOT list_contains(teams, ''))
                 IS NOT TRUE THEN 'match_name'
            WHEN regexp_full_match(result, ' *\d{1,3}:\d{1,3} *') IS NOT TRUE THEN 'result'
            WHEN bad_odds[1] THEN 'h_odd'
            WHEN bad_odds[2] THEN 'd_odd'
            WHEN bad_odds[3] THEN 'a_odd'
       END AS reason
FROM dated
