-- Every distinct play-type row, whatever its label, with its pull's policy flag (500 rows).
WITH d AS (SELECT DISTINCT * FROM playtype_rows),
n AS (SELECT season, season_type, fetched_at, count(*) AS c FROM d GROUP BY ALL)
SELECT d.season, d.season_type, d.fetched_at, player_id, team_abbreviation, play_type, gp, poss,
       pts, fgm, fga, tov_poss_pct, score_poss_pct, percentile, n.c >= 500 AS policy_ok
FROM d JOIN n USING (season, season_type, fetched_at)
