-- Every distinct box-score row with its pull's policy flag (150 distinct rows).
WITH d AS (SELECT DISTINCT * FROM box_scores),
n AS (SELECT season, season_type, fetched_at, count(*) AS c FROM d GROUP BY ALL)
SELECT d.season, d.season_type, d.fetched_at, player_id, player_name, team_abbreviation, gp, minutes,
       n.c >= 150 AS policy_ok
FROM d JOIN n USING (season, season_type, fetched_at)
