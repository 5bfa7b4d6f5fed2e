"""Landed pages and pulls, on rows made up for these tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from playvalue.constants import CONTRACT_LABELS
from playvalue.operators import golden, staging, views
from playvalue.operators.views import L
from playvalue.plans import jobs
from playvalue.plans.season_model import SeasonModel
from playvalue.sources import feeds, pbp

SEASON = ("2020-21", "Regular Season")


def day(n):
    return dt.datetime(2021, 4, n)


def write(spark, folder, name, rows):
    schema = feeds.schema_of(name.removesuffix("_2"))
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_only_the_entries_decide_whether_a_page_is_kept(spark):
    entry = '{"EntityId": "1", "Name": "A"}'
    pages = {
        1: f'{{"multi_row_table_data": [{entry}]}}',
        2: f'{{"total": 1, "total": 2, "multi_row_table_data": [{entry}, {entry}]}}',  # a repeated key
        3: f'{{"multi_row_table_data": [{entry}, {{"Ent',  # cut off
        4: '{"multi_row_table_data": []}',
        5: '{"other": 1}',
    }
    rows = spark.createDataFrame([(i, *SEASON, day(1), 1, p) for i, p in pages.items()], feeds.schema_of("pbp_payloads"))
    parsed = pbp.parse_pages(rows)
    assert {r.payload_id: r.n for r in pbp.flatten_entries(parsed).groupBy("payload_id").agg(F.count("*").alias("n")).collect()} == {1: 1, 2: 2}
    assert {r.payload_id for r in pbp.quarantined_pages(parsed).collect()} == {3, 4, 5}


def test_latest_pull_is_chosen_before_unknown_labels_go(spark, tmp_path):
    stint = {"player_id": 1, "team_id": 1, "team_abbreviation": "AAA", "season": SEASON[0], "season_type": SEASON[1], "gp": 1, "poss": 10, "pts": 9}
    write(spark, tmp_path, "playtype_rows", [stint | {"play_type": "Cut", "fetched_at": day(1)}, stint | {"play_type": "cut ", "fetched_at": day(2)}])
    assert SeasonModel(spark, str(tmp_path)).play_types_latest.count() == 0


def test_staged_rows_add_only_carried_players(spark):
    rows = spark.createDataFrame([(*SEASON, 1, day(1), "old"), (*SEASON, 1, day(2), "new"), (*SEASON, 2, day(1), "kept")],
                                 "season string, season_type string, player_id long, fetched_at timestamp, v string")
    carried = spark.createDataFrame([(*SEASON, 2, True, day(1))], "season string, season_type string, player_id long, carried boolean, carried_from timestamp")
    staged = staging.staged_rows(rows, carried, feeds.latest_fetch(rows))
    assert {(r.v, r.carried_forward) for r in staged.collect()} == {("new", False), ("kept", True)}


def test_feed_policy_reports_missing_columns_and_unreadable_pulls(spark, tmp_path):
    pull = {"season": SEASON[0], "season_type": SEASON[1], "fetched_at": day(1)}
    for name in ("passing_totals", "playtype_rows", "league_pages", "shot_tracking"):
        write(spark, tmp_path, name, [pull | {"player_id": 1}])
    write(spark, tmp_path, "box_scores_2", [pull | {"player_id": 1, "fetched_at": day(3)}])
    spark.createDataFrame([(*SEASON, day(1), 5)], "season string, season_type string, fetched_at timestamp, gp long").write.parquet(f"{tmp_path}/box_scores.parquet")
    good = json.dumps({"multi_row_table_data": [{"EntityId": None, "Name": "A"}]})
    write(spark, tmp_path, "pbp_payloads", [pull | {"payload_id": 1, "page_no": 1, "payload": good},
                                            pull | {"payload_id": 2, "page_no": 1, "payload": "{", "fetched_at": day(2)}])
    policy = {(r.feed, r.fetched_at): (r.n_rows, r.required_ok) for r in jobs.check_feed_policy(spark, str(tmp_path)).collect()}
    assert policy[("box", day(1))] == (1, False)  # its file has no player_id
    assert policy[("box", day(3))] == (1, True)  # a later file has it
    assert policy[("passing", day(1))] == (1, True)
    assert policy[("pbp", day(1))] == (1, True)
    assert policy[("pbp", day(2))] == (0, False)


def league_rows(spark, rows):
    """A league table of the given labels; all others are null."""
    text = {"Player", "Year", "Season type", "Tm"}
    columns = ["player_id", *dict.fromkeys(CONTRACT_LABELS)]
    schema = ", ".join(f"`{c}` {'string' if c in text else 'long' if c == 'player_id' else 'double'}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def test_legacy_view_has_the_columns_that_pages_read(spark):
    row = {"Player": "A B", "Year": "2020-21", "Games": 10.0, "Total Plays/g": 3.0, "On-ball PRF/g": 5.0, "On-ball PC/g": 2.0}
    table = views.legacy_view(league_rows(spark, [row]))
    assert len(table.columns) == 35
    assert table.columns[:10] == ["Player", "Year", "Player Year", "Games", "Total plays", "On-ball PRF/g", "On-ball PRF baseline",
                                  "On-ball Plays/g", "On-ball rORTG", "On-ball PC/g"]
    assert "Total PRF/g baseline" in table.columns and "Off-ball: Space PRF/g baseline" in table.columns
    first = table.first()
    assert (first["Player Year"], first["Total plays"], first["On-ball PRF baseline"]) == ("A B 2020-21", 30.0, 3.0)


def test_team_totals_sum_games_times_rates(spark):
    common = {"Year": "2020-21", "Season type": "Regular Season"}
    rows = [common | {"Tm": "AAA", "Games": 10.0, "On-ball Plays/g": 4.0, "On-ball PRF/g": 5.0, "On-ball PC/g": 1.0},
            common | {"Tm": "AAA", "Games": 5.0, "On-ball Plays/g": 2.0, "On-ball PRF/g": 1.0}, common | {"Games": 3.0}]
    totals = {(r.Tm, r.role_group): r for r in views.team_season_totals(league_rows(spark, rows)).collect()}
    assert len(totals) == 12
    on_ball = totals[("AAA", "On-ball")]
    assert (on_ball.n_players, on_ball.prf, on_ball.plays, on_ball.pc, on_ball.rortg) == (2, 55.0, 50.0, 10.0, 20.0)
    assert totals[(None, "Total")].rortg is None and totals[(None, "Total")].prf == 0


def test_golden_comparison_finds_a_gap_and_skips_low_coverage(spark):
    common = {"Year": "2020-21", "Season type": "Regular Season", "Games": 10.0, "Off-ball: Partner Plays/g": 4.0}
    lt = league_rows(spark, [common | {"player_id": 1, "Player": "José Díaz"}, common | {"player_id": 2, "Player": "B"}])
    covered = spark.createDataFrame([(*SEASON, 1, 9), (*SEASON, 2, 7)], "season string, season_type string, player_id long, play_type_games long")
    sheet = {"season": SEASON[0], "season_type": SEASON[1], "games": 10}
    schema = feeds.schema_of("golden_exports")
    rows = [sheet | {"golden_id": 1, "player": "JOSE DIAZ", "partner_plays_g": 6.0}, sheet | {"golden_id": 2, "player": "b", "partner_plays_g": 99.0}]
    found = golden.compare(lt, covered, spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema), 0.5, 15).collect()
    assert [(r.golden_id, r.gap, r.n_matched, r.n_tested, r.n_skipped, r.n_over_tolerance) for r in found] == [(1, 2.0, 2, 1, 1, 1)]
