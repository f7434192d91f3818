-- For each row of the relation "sides", its team's form over the earlier dates of "matches".
WITH history AS (
    SELECT s.match_id, s.host, h.host AS venue, h.match_date, h.points, h.goals, h.goals_sf,
           row_number() OVER (
               PARTITION BY s.match_id, s.host ORDER BY h.match_date DESC, h.match_id DESC
           ) AS age,
           pow(0.5, least(age, count(*) OVER (PARTITION BY s.match_id, s.host) - 1)) AS weight
    FROM sides s JOIN {{_log}} h USING (league, season, team)
    WHERE h.match_date < s.match_date
)
SELECT match_id, host, s.league, s.season, s.team,
       max(h.match_date) AS last_date, (s.match_date - max(h.match_date))::INT AS days_ls_match,
       coalesce(sum(h.points), 0)::BIGINT AS points,
       coalesce(sum(h.goals), 0)::BIGINT AS goals,
       coalesce(sum(h.goals_sf), 0)::BIGINT AS goals_sf,
       count(*) FILTER (h.points = 3) AS wins,
       count(*) FILTER (h.points = 1) AS draws,
       count(*) FILTER (h.points = 0) AS losses,
       (count(*) FILTER (age <= 3))::INT AS recent_matches,
       coalesce(avg(h.points) FILTER (age <= 3), 0) AS l_points,
       coalesce(avg(h.goals) FILTER (age <= 3), 0) AS l_goals,
       coalesce(avg(h.goals_sf) FILTER (age <= 3), 0) AS l_goals_sf,
       coalesce(sum(h.points) FILTER (age <= 3), 0) / 3 AS coded_l_points,
       coalesce(sum(h.goals), 0) / 3 AS coded_l_goals,
       coalesce(sum(if(venue = 'home', h.goals_sf, h.goals)), 0) / 3 AS coded_l_goals_sf,
       coalesce(sum(h.points * weight), 0) AS l_wavg_points,
       coalesce(sum(h.goals * weight), 0) AS l_wavg_goals,
       coalesce(sum(h.goals_sf * weight), 0) AS l_wavg_goals_sf,
       coalesce(min(age) FILTER (h.points <> 3) - 1, count(age)) AS win_streak,
       coalesce(min(age) FILTER (h.points <> 0) - 1, count(age)) AS loss_streak,
       coalesce(min(age) FILTER (h.points <> 1) - 1, count(age)) AS draw_streak
FROM sides s LEFT JOIN history h USING (match_id, host)
GROUP BY match_id, host, s.league, s.season, s.team, s.match_date
