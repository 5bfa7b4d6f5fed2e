-- League made shots by shot type and dribble range from each season's latest tracking pull.
WITH s AS (
WITH latest AS (SELECT season, season_type, max(fetched_at) AS l FROM shot_tracking GROUP BY ALL)
SELECT DISTINCT x.* FROM shot_tracking x JOIN latest USING (season, season_type) WHERE x.fetched_at = latest.l
),
a AS (SELECT season, season_type,
  CAST(coalesce(sum(fgm) FILTER (WHERE category = 'Catch and Shoot'), 0) AS BIGINT) AS cs_fgm,
  CAST(coalesce(sum(fg3m) FILTER (WHERE category = 'Catch and Shoot'), 0) AS BIGINT) AS cs_fg3m,
  CAST(coalesce(sum(fgm) FILTER (WHERE category = 'Pull Ups'), 0) AS BIGINT) AS pu_fgm,
  CAST(coalesce(sum(fg3m) FILTER (WHERE category = 'Pull Ups'), 0) AS BIGINT) AS pu_fg3m,
  CAST(coalesce(sum(fgm) FILTER (WHERE category = 'Less than 10 ft'), 0) AS BIGINT) AS lt10_fgm,
  CAST(coalesce(sum(fgm) FILTER (WHERE category = 'Other'), 0) AS BIGINT) AS other_fgm,
  CAST(coalesce(sum(fgm) FILTER (WHERE category = '0 Dribbles'), 0) AS BIGINT) AS drib0_fgm,
  CAST(coalesce(sum(fgm) FILTER (WHERE category = '1 Dribble'), 0) AS BIGINT) AS drib1_fgm,
  CAST(coalesce(sum(fgm) FILTER (WHERE category IN ('2 Dribbles', '3-6 Dribbles', '7+ Dribbles')), 0) AS BIGINT) AS drib2plus_fgm
  FROM s GROUP BY ALL)
SELECT *, drib0_fgm + drib1_fgm + drib2plus_fgm AS total_fgm,
  cs_fgm + pu_fgm < drib0_fgm + drib1_fgm + drib2plus_fgm AS check_cs_pu,
  cs_fgm <= drib0_fgm AS check_cs_drib0 FROM a
