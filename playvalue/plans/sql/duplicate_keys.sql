-- Player ids with two or more distinct rows in a season's latest box-score pull.
WITH b AS (
WITH latest AS (SELECT season, season_type, max(fetched_at) AS l FROM box_scores GROUP BY ALL)
SELECT DISTINCT x.* FROM box_scores x JOIN latest USING (season, season_type) WHERE x.fetched_at = latest.l
)
SELECT season, season_type, player_id, CAST(count(*) AS BIGINT) AS n_rows
FROM b GROUP BY ALL HAVING count(*) > 1
