-- Season dimension: every (season, season_type) in the six feeds with its derived labels.
WITH k AS (
  SELECT season, season_type FROM box_scores UNION SELECT season, season_type FROM passing_totals
  UNION SELECT season, season_type FROM playtype_rows UNION SELECT season, season_type FROM pbp_payloads
  UNION SELECT season, season_type FROM shot_tracking UNION SELECT season, season_type FROM league_pages)
SELECT season, season_type, CAST(substr(season, 1, 4) AS INT) AS start_year,
       CAST(substr(season, 1, 4) AS INT) + 1 AS file_year,
       CASE WHEN season_type = 'Regular Season' THEN 'regular' ELSE 'playoffs' END AS season_slug,
       CASE WHEN season_type = 'Regular Season' THEN 'RS' ELSE 'Playoffs' END AS type_label
FROM k
