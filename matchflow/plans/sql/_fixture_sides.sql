-- Both teams' sides of every open fixture.
WITH matches AS (
    SELECT *, NULL AS h_match_points, NULL AS a_match_points
    FROM match_results
    WHERE home_team <> away_team AND (home_score IS NULL OR away_score IS NULL)
)
SELECT * FROM {{_log}}
