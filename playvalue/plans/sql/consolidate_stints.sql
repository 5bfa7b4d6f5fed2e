-- Play-type stints of the latest pull merged per player and play type.
WITH p AS (
WITH latest AS (SELECT season, season_type, max(fetched_at) AS l FROM playtype_rows GROUP BY ALL)
SELECT DISTINCT x.* FROM playtype_rows x JOIN latest USING (season, season_type) WHERE x.fetched_at = latest.l
), k AS (SELECT * FROM p WHERE play_type IN ('Isolation','PRBallHandler','Postup','Misc','PRRollman','Handoff','Spotup','OffScreen','Cut','OffRebound','Transition'))
SELECT season, season_type, player_id, play_type,
  CAST(sum(gp) AS BIGINT) AS gp, CAST(sum(poss) AS BIGINT) AS poss, CAST(sum(pts) AS BIGINT) AS pts,
  CAST(sum(fgm) AS BIGINT) AS fgm, CAST(sum(fga) AS BIGINT) AS fga,
  CASE WHEN sum(poss) <> 0 THEN round_even(sum(pts) / sum(poss), 3) END AS ppp,
  arg_max(tov_poss_pct, (poss IS NOT NULL, coalesce(poss, 0), team_abbreviation, tov_poss_pct)) FILTER (WHERE tov_poss_pct IS NOT NULL) AS tov_poss_pct,
  arg_max(score_poss_pct, (poss IS NOT NULL, coalesce(poss, 0), team_abbreviation, score_poss_pct)) FILTER (WHERE score_poss_pct IS NOT NULL) AS score_poss_pct,
  arg_max(percentile, (poss IS NOT NULL, coalesce(poss, 0), team_abbreviation, percentile)) FILTER (WHERE percentile IS NOT NULL) AS percentile,
  CAST(count(*) AS BIGINT) AS n_stints
FROM k GROUP BY ALL
