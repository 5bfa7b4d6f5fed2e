"""Name suggestions, player types, forecasts and simulated teams on input made up for these tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from playvalue.operators import archetypes, random_teams, spelling

PLAYER = "season string, season_type string, player_id long"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_close_keys_equal_all_pairs(spark):
    rng = random.Random(5)
    known = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 22))) for _ in range(150)}
    asked = {"", "a", "abcab"}
    for key in sorted(known):
        chars = list(key)
        for _ in range(rng.randint(0, len(key) // 4 + 1)):
            at, do = rng.randrange(len(chars) + 1), rng.randrange(3)
            chars[at:at + (do > 0)] = rng.choice("abc") * (do < 2)
        asked.add("".join(chars))
    found = spelling.close_keys(spark.createDataFrame([(k,) for k in asked] + [(None,)], "compared_key string"),
                                spark.createDataFrame([(k,) for k in known] + [("",), (None,)], "source_key string")).collect()
    want = {(a, k): 1 - edits(a, k) / max(len(a), len(k)) for a in asked for k in known if a and 5 * edits(a, k) <= max(len(a), len(k))}
    assert len(want) > 100 and len(found) == len(want)
    assert {(r.compared_key, r.source_key): r.similarity for r in found} == pytest.approx(want)


def test_players_are_suggested_by_closest_spelling(spark):
    names = spark.createDataFrame([("Jon Smithe", "jonsmithe"), ("Nobody", "nobody"), ("(x)", "")], "name string, compared_key string")
    aliases = spark.createDataFrame([("johnsmith", "johnsmith"), ("johnsmith", "jonsmith"), ("jonsmythe", "jonsmythe"), ("other", "otherone")],
                                    "player_key string, source_key string")
    found = [tuple(r) for r in spelling.suggest_players(names, aliases).select("name", "position", "player_key", "matched_key").orderBy("name", "position").collect()]
    assert found == [("(x)", 1, None, None), ("Jon Smithe", 1, "johnsmith", "jonsmith"), ("Jon Smithe", 2, "jonsmythe", "jonsmythe"), ("Nobody", 1, None, None)]


def test_archetypes_find_separate_groups(spark):
    rng = random.Random(3)
    middles = [[0.8 if i == j else 0.05 for i in range(5)] for j in range(5)] + [[0.5, 0.5, 0, 0, 0], [0, 0, 0.5, 0.5, 0], [0.2] * 5]
    rows = []
    for g, middle in enumerate(middles):
        for _ in range(20 + 10 * g):
            parts = [max(0, m + rng.gauss(0, 0.01)) for m in middle]
            rows.append(("s", "t", 1000 * g + len(rows), [p / sum(parts) for p in parts]))
    out, centres = archetypes.role_archetypes(spark.createDataFrame(rows, f"{PLAYER}, mix array<double>"))
    found = {r.player_id: r for r in out.collect()}
    assert len(found) == len(rows) and max(r.distance for r in found.values()) < 0.1
    assert all(found[i].archetype == 8 - i // 1000 for _, _, i, _ in rows)  # the last group made is the largest
    assert [r.n_members for r in centres.orderBy("archetype").collect()] == [90 - 10 * i for i in range(8)]


def test_few_mixes_are_archetypes_of_their_own(spark):
    rows = [("s", "t", i, [1.0, 0.0, 0.0, 0.0, 0.0] if i < 3 else [0.0, 1.0, 0.0, 0.0, 0.0]) for i in range(5)]
    mixes = spark.createDataFrame(rows, f"{PLAYER}, mix array<double>")
    out, _ = archetypes.role_archetypes(mixes)
    assert [(r.archetype, r.distance) for r in out.orderBy("player_id").collect()] == [(1, 0.0)] * 3 + [(2, 0.0)] * 2
    assert archetypes.role_archetypes(mixes.where("false"))[0].count() == 0


def seasons_of_players(n):
    """Players with a lasting skill and noise around it, made up for this test."""
    rng = random.Random(9)
    rows = []
    for player in range(n):
        skill = rng.gauss(0, 2)
        rows += [(player, f"{y}-{(y + 1) % 100:02d}", rng.uniform(600, 5000), skill + rng.gauss(0, 2)) for y in range(2015, 2021) if rng.random() < 0.8]
    return rows


def test_worst_plays_of_teams_of_two(spark):
    """Two players with 60 plays each: a team is one whole and half of another, so its worst 30 plays are of the worse."""
    players = spark.createDataFrame([("a", "t", 1, 60.0, -10.0), ("a", "t", 2, 60.0, 10.0)], f"{PLAYER}, plays double, rortg double")
    teams = random_teams.random_teams(players, 20_000)
    assert [r.p for r in teams.groupBy("team").agg(F.sum("plays").alias("p")).select("p").distinct().collect()] == [90.0]
    curve, coefficients = random_teams.floor_raising_curve(teams)
    rows, fit = curve.orderBy("n_plays").collect(), coefficients.first()
    assert [r.n_plays for r in rows] == list(range(1, 46))
    assert all(r.marginal_rortg == pytest.approx(-5 if r.n_plays <= 30 else 0, abs=0.3) for r in rows)
    total = 0
    for r in rows:
        total -= r.marginal_rortg / 100
        assert r.floor_value == pytest.approx(total)
        assert r.fitted_value == pytest.approx(fit.quadratic * r.n_plays ** 2 + fit.linear * r.n_plays + fit.constant)
    import numpy as np
    want = np.polyfit([r.n_plays for r in rows], [r.floor_value for r in rows], 2)
    assert [fit.quadratic, fit.linear, fit.constant] == pytest.approx(list(want), abs=1e-9)
    assert random_teams.floor_raising_curve(random_teams.random_teams(players.where("false"), 10))[0].count() == 0
    assert math.isclose(rows[0].marginal_rortg, rows[29].marginal_rortg)
