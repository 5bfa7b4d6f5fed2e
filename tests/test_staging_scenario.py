"""Carry-forward over three made-up pulls of one season."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from playvalue.operators import staging
from playvalue.plans import jobs
from playvalue.sources.feeds import schema_of

SEASON, TYPE = "2030-31", "Regular Season"
T1, T2, T3 = (dt.datetime(2031, 1, d, 4, 0) for d in (1, 2, 3))


def _rows(table, dicts):
    names = [f.name for f in schema_of(table).fields]
    return [Row(**{n: d.get(n) for n in names}) for d in dicts]


def _write(spark, root, table, dicts):
    df = spark.createDataFrame(_rows(table, dicts), schema_of(table))
    df.write.parquet(f"{root}/{table}.parquet")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    key = {"season": SEASON, "season_type": TYPE}
    # made-up players and pulls
    names = {1: "Alpha One", 2: "Beta Two", 3: "Gamma Three"}
    box = [{**key, "fetched_at": t, "player_id": p, "player_name": names[p], "team_id": 10,
            "team_abbreviation": "AAA", "gp": 10, "minutes": 200.0}
           for t in (T1, T2, T3) for p in (1, 2, 3)]
    passing_pulls = {T1: (1, 2, 3), T2: (1, 3), T3: (1,)}
    passing = [{**key, "fetched_at": t, "player_id": p, "team_id": 10, "ast": 4 * p,
                "ast_adj": 4 * p, "secondary_ast": 0, "potential_ast": 10 * p,
                "ast_pts_created": 9 * p, "gp": 10, "minutes": 200.0}
               for t, ps in passing_pulls.items() for p in ps]
    plays = [{**key, "fetched_at": T1, "player_id": 1, "team_id": 10, "team_abbreviation": "AAA",
              "play_type": "Isolation", "gp": 5, "poss": 40, "pts": 36, "fgm": 15, "fga": 35,
              "tov_poss_pct": 0.1},
             {**key, "fetched_at": T3, "player_id": 1, "team_id": 10, "team_abbreviation": "AAA",
              "play_type": "Isolation", "gp": 6, "poss": 50, "pts": 45, "fgm": 18, "fga": 40,
              "tov_poss_pct": 0.1},
             {**key, "fetched_at": T3, "player_id": 2, "team_id": 10, "team_abbreviation": "AAA",
              "play_type": "Cut", "gp": 6, "poss": 20, "pts": 26, "fgm": 12, "fga": 16,
              "tov_poss_pct": 0.05}]
    entries = [{"EntityId": "1", "Name": "Alpha One", "OffPoss": 300, "Turnovers": 10,
                "BadPassTurnovers": 4},
               {"EntityId": "2", "Name": "Beta Two", "OffPoss": 200, "Turnovers": 4},
               {"EntityId": None, "Name": "Gamma Three", "OffPoss": 150}]
    payloads = [{**key, "fetched_at": T3, "payload_id": 1, "page_no": 0,
                 "payload": json.dumps({"multi_row_table_data": entries})}]
    shots = [{**key, "fetched_at": T3, "player_id": 1, "split": "shot_type",
              "category": "Catch and Shoot", "fgm": 5, "fga": 10, "fg3m": 2, "fg3a": 5}]
    _write(spark, root, "box_scores", box)
    _write(spark, root, "passing_totals", passing)
    _write(spark, root, "playtype_rows", plays)
    _write(spark, root, "pbp_payloads", payloads)
    _write(spark, root, "shot_tracking", shots)
    _write(spark, root, "league_pages", [{**key, "fetched_at": T3, "page_id": 1,
                                          "page_kind": "context", "url": "u", "html": "<p/>"}])
    _write(spark, root, "name_sheets", [{"file_name": "names_2031.csv", "row_no": 0,
                                         "bbi_name": "Gamma Three", "pbp_name": "Gamma Three",
                                         "nba_name": "Gamma Three"}])
    return root


def test_stage_players_from_latest_pulls(spark, landed):
    rows = {r.player_id: r for r in jobs.stage_players(spark, landed).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3].in_pbp and not rows[3].in_passing and not rows[3].in_play_types
    assert rows[2].player_name == "Beta Two"


def test_carry_forward_picks_last_pull_with_the_player(spark, landed):
    got = {(r.source, r.player_id): (r.carried, r.carried_from)
           for r in jobs.carry_forward(spark, landed).collect()}
    assert got == {("passing", 2): (True, T1), ("passing", 3): (True, T2),
                   ("play_types", 3): (False, None)}


def test_carried_values_are_staged(spark, landed):
    vol = {r.player_id: r for r in jobs.playmaking_volume(spark, landed).collect()}
    # player 3 carries its passing row from the second pull: potential assists 30
    assert vol[3].x == 30.0 and vol[2].x == 20.0 and vol[1].x == 10.0


def test_resolved_by_name_and_report_adds_up(spark, landed):
    resolved = {r.name: (r.player_id, r.via) for r in jobs.resolve_player_ids(spark, landed).collect()}
    assert resolved["Gamma Three"] == (3, "name")
    report = {r.source: r for r in jobs.carry_forward_report(spark, landed).collect()}
    assert report["passing"].missing_ids == [2, 3] and report["passing"].carried_ids == [2, 3]
    assert report["play_types"].not_found_ids == [3]
    assert report["pbp"].missing_count == 0


def test_stints_count_repeats_once_and_are_shuffled_once(spark):
    """Rows made up for this test: a repeat, and two that differ only in which of two rates is known."""
    schema = schema_of("playtype_rows")
    known = {"player_id": 1, "season": "2020-21", "season_type": "Playoffs", "play_type": "Cut", "team_abbreviation": "BOS", "gp": 2, "poss": 10, "pts": 7}
    rows = [known, known, known | {"fg_pct": 0.5}, known | {"efg_pct": 0.5}]
    landed = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    merged = staging.consolidate_stints(staging.distinct_stints(landed))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [(r.n_stints, r.poss, r.pts, r.ppp) for r in merged.collect()] == [(3, 30, 21, 0.7)]
