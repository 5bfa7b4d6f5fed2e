"""Similar players, daily lines, feed comparison and values by age against plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playvalue.operators import landing, similar
from playvalue.plans import history, jobs
from playvalue.sources import feeds

SK = "season string, season_type string"


def test_nearest_mixes_equal_all_pairs(spark):
    """Mixes made up for this test: spread and clustered ones, many equal ones, and a season of three."""
    import random
    rng = random.Random(2)
    def mix(spread):
        parts = [abs(b + rng.gauss(0, spread)) for b in (0.4, 0.1, 0.3, 0.1, 0.1)]
        return [p / sum(parts) for p in parts]
    rows = [("a", "R", i, mix(rng.choice([0.01, 0.1, 1]))) for i in range(500)]
    rows += [("a", "R", 1000 + i, [1.0, 0.0, 0.0, 0.0, 0.0]) for i in range(60)] + [("b", "R", i, mix(1)) for i in range(3)]
    found = defaultdict(list)
    for r in similar.nearest_mixes(spark.createDataFrame(rows, f"{SK}, player_id long, mix array<double>")).orderBy("position").collect():
        found[r.season, r.player_id].append((r.distance, r.similar_id))
    for season, _, i, own in rows:
        near = sorted((round(math.dist(own, m), 6), j) for s, _, j, m in rows if s == season and j != i)[:10]
        assert [j for _, j in found[season, i]] == [j for _, j in near]


def test_rows_compared_grow_with_the_mixes_not_their_pairs(spark):
    """Random mixes, made up for this test."""
    import random
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        parts = [rng.random() for _ in range(5)]
        rows.append(("a", "R", i, [p / sum(parts) for p in parts]))
    places, found = similar.near_mixes(spark.createDataFrame(rows, f"{SK}, player_id long, mix array<double>"), 10)
    assert places.count() == 4000
    assert 11 * 4000 <= found.count() < 100 * 4000


def test_lines_add_up_to_the_totals(spark, sf001):
    lines = history.daily_lines(spark, sf001).groupBy("season", "season_type", "player_id").agg(
        F.sum("pts").alias("pts"), F.min("since").alias("first"), F.max("fetched_at").alias("last")).collect()
    box = {}
    for r in feeds.read_table(spark, sf001, "box_scores").where("season = '2025-26'").collect():
        box.setdefault((r.player_id, r.fetched_at), []).append(r)
    assert lines
    for r in lines:
        ends = box[r.player_id, r.last], box[r.player_id, r.first]
        if all(len(e) == 1 for e in ends):
            assert r.pts == ends[0][0].pts - ends[1][0].pts


def test_totals_taken_back_are_marked(spark, tmp_path):
    """Three pulls of two players, made up for this test; one has no row in the second."""
    schema = feeds.schema_of("box_scores")
    row = lambda day, player, pts, minutes=None: tuple({"player_id": player, "season": "s", "season_type": "t", "gp": day, "pts": pts, "minutes": minutes}.get(
        c) for c in schema.names[:7]) + (__import__("datetime").datetime(2021, 4, day),) + tuple({"gp": day, "pts": pts, "minutes": minutes}.get(c) for c in schema.names[8:])
    assert schema.names[7] == "fetched_at"
    rows = [row(1, 1, 10, 5.0), row(2, 1, 9, 7.5), row(3, 1, 12), row(1, 2, 1), row(3, 2, 4)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/box_scores.parquet")
    found = {(r.player_id, r.fetched_at.day): (r.since.day, r.games, r.pts, r.minutes, r.restated) for r in history.daily_lines(spark, str(tmp_path)).collect()}
    assert found == {(1, 2): (1, 1, -1, 2.5, True), (1, 3): (2, 1, 3, None, False), (2, 3): (1, 2, 3, None, False)}


def test_feeds_agree_within_a_fifth(spark):
    box = spark.createDataFrame([("s", "t", 1, 10, 100.0, 5, 0, 8), ("s", "t", 2, 1, 1.0, 1, 1, 1)], f"{SK}, player_id long, gp long, minutes double, ast long, pts long, tov long")
    passing = spark.createDataFrame([("s", "t", 1, 8, 79.0, None)], f"{SK}, player_id long, gp long, minutes double, ast long")
    pbp = spark.createDataFrame([("s", "t", 1, 10, 100, 5, 0, 11)], f"{SK}, player_id long, games_played long, minutes long, assists long, points long, turnovers long")
    found = {(r.feed, r.quantity): (r.gap, r.agrees) for r in landing.reconcile_feeds(box, {"passing": passing, "pbp": pbp}).collect()}
    assert found == {("passing", "games"): (-2, True), ("passing", "minutes"): (-21, False), ("passing", "ast"): (None, None), ("pbp", "games"): (0, True),
                     ("pbp", "minutes"): (0, True), ("pbp", "ast"): (0, True), ("pbp", "pts"): (0, True), ("pbp", "tov"): (3, False)}


def test_value_by_age_equals_pairs_of_seasons(spark, sf001):
    lt = {}
    for r in jobs._lt(spark, sf001).where("`Season type` = 'Regular Season' and Possessions >= 600").collect():
        lt[r.player_id, int(r.Year[:4])] = r
    ages = {(r.player_id, int(r.season[:4])): r.age for r in feeds.latest_pull(feeds.read_table(spark, sf001, "box_scores")).where(
        "season_type = 'Regular Season'").orderBy("gp", "minutes").collect()}
    label = "Total PC/75 (floor raising adj.)"
    changes = defaultdict(list)
    for (player, year), row in lt.items():
        after = lt.get((player, year + 1))
        if after and ages[player, year] is not None and None not in (row[label], after[label]):
            changes[int(ages[player, year])].append((after[label] - row[label], min(row.Possessions, after.Possessions)))
    curve = 0
    found = {r.age: r for r in history.aging_curve(spark, sf001).where("role_group = 'Total'").collect()}
    assert found.keys() == changes.keys() and len(found) > 3
    for age in sorted(changes):
        mean = sum(c * w for c, w in changes[age]) / sum(w for _, w in changes[age])
        curve += mean
        assert found[age].n_pairs == len(changes[age])
        assert (found[age].mean_change, found[age].curve) == (pytest.approx(mean), pytest.approx(curve))
