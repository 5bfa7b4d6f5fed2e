"""The streaming refresh over a landing folder that grows, with players made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playvalue.plans import history, jobs
from playvalue.sources import feeds

PLAYERS = range(1, 41)
FEEDS = ["box_scores", "passing_totals", "playtype_rows", "pbp_payloads", "shot_tracking", "league_pages"]
AVERAGES = "<table id='{0}'><thead><tr class='league_averages'>{1}</tr></thead></table>".replace("'", '"')


def land(spark, root, day, season="2020-21", feed_names=FEEDS, suffix="", parts=2, players=PLAYERS, repeated=()):
    """One pull of some feeds, each as a folder of part files; ``repeated`` players are listed twice with different values."""
    pull = {"season": season, "season_type": "Regular Season", "fetched_at": dt.datetime(2021, 4, day), "team_id": 1, "team_abbreviation": "AAA"}
    stats = {"gp": 10, "minutes": 300.0, "pts": 90, "fgm": 30, "fga": 80, "ast": 20, "poss": 50, "potential_ast": 40}
    entries = [{"EntityId": str(p), "Name": f"Player {p}", "GamesPlayed": 10, "OffPoss": 700, "Turnovers": 9} for p in players]
    rows = {name: [pull | stats | {"player_id": p, "player_name": f"Player {p}", "play_type": "Cut", "split": "shot_type", "category": "Other"} for p in players]
            for name in feed_names}
    if "pbp_payloads" in rows:
        rows["pbp_payloads"] = [pull | {"payload_id": day, "page_no": 1, "payload": json.dumps({"multi_row_table_data": entries})}]
    if "league_pages" in rows:
        cells = "".join(f'<td class="stat value">{v}</td>' for v in (50, 98.5, 25, 1, 1, 13.5, 110))
        rows["league_pages"] = [pull | {"page_id": day * 10 + i, "page_kind": kind, "url": "u", "html": AVERAGES.format(table, cells)}
                                for i, (kind, table) in enumerate([("four_factors", "league_four_factors"), ("context", "league_offense_halfcourt_and_putbacks")])]
    if "box_scores" in rows:
        rows["box_scores"] += [row | {"gp": 9} for row in rows["box_scores"] if row["player_id"] in repeated]
    for name, values in rows.items():
        schema = feeds.schema_of(name)
        table = spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)
        table.repartition(parts).write.parquet(f"{root}/{name}{suffix}.parquet")


@pytest.fixture
def landing(spark, tmp_path):
    root = str(tmp_path / "landed")
    land(spark, root, 1)
    spark.createDataFrame([], feeds.schema_of("name_sheets")).write.parquet(f"{root}/name_sheets.parquet")
    return root, str(tmp_path / "state")


def test_a_day_has_the_values_of_what_had_landed_by_then(spark, sf0001, tmp_path):
    """Each day of the running season against the league table over tables cut off at its end."""
    trend = history.daily_value_trend(spark, sf0001).where("season = '2025-26'")
    day = dt.date(2026, 4, 11)
    for name in feeds.SCHEMAS:
        rows = feeds.read_table(spark, sf0001, name)
        if "fetched_at" in rows.columns:
            rows = rows.where((F.col("season") == "2025-26") & (F.col("fetched_at") < "2026-04-12"))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    table = jobs.league_table(spark, str(tmp_path))
    wanted = {r.player_id: r for r in table.select("player_id", "Player", F.col("`Total PC/g (floor raising adj.)`").alias("value"), "Possessions").collect()}
    found = {r.player_id: r for r in trend.where(F.col("day") == day).collect()}
    assert found.keys() == wanted.keys() and len(found) > 10
    for i, r in found.items():
        assert r.Player == wanted[i].Player and r.value == pytest.approx(wanted[i].value, abs=1e-9)
    ranked = sorted((i for i, r in wanted.items() if (r.Possessions or 0) >= 600 and r.value is not None), key=lambda i: (-wanted[i].value, i))
    assert {i: r.value_rank for i, r in found.items() if r.value_rank} == {i: k for k, i in enumerate(ranked, 1)}
    before = {r.player_id: r.value for r in trend.where(F.col("day") == day - dt.timedelta(1)).collect()}
    for i, r in found.items():
        change = None if r.value is None or before.get(i) is None else r.value - before[i]
        assert r.value_change == pytest.approx(change, abs=1e-9)
