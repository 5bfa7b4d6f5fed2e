"""Sources and sinks: season-scoped scans, reports, typing, stacking, wide export."""


from pyspark.sql.types import StructType

from playvalue.functions.exprs import coerce_types
from playvalue.plans import jobs
from playvalue.sources import feeds, sinks


def test_scan_seasons_pushes_filter_and_prunes(spark, sf001):
    df = feeds.scan_seasons(spark, sf001, "box_scores", [("2024-25", "Playoffs")],
                            ["season", "season_type", "player_id", "gp"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "season_type" in plan
    assert "minutes" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert {(r.season, r.season_type) for r in df.collect()} == {("2024-25", "Playoffs")}


def test_season_report_round_trip(spark, sf001, tmp_path):
    values = jobs.extract_league_averages(spark, sf001)
    path = sinks.write_season_report(values, None, str(tmp_path), "league_averages")
    back = sinks.read_season_report(spark, path)
    got = {(r.season, r.season_type): (r.h, r.k) for r in back.collect()}
    want = {(r.season, r.season_type): (r.h, r.k) for r in values.collect()}
    assert got == want


def test_coerce_types(spark):
    # made-up text cells, as a CSV export would hold them
    raw = spark.createDataFrame([("1.5", "True", "x"), ("", "False", ""), ("abc", " ", "y")],
                                "a string, b string, c string")
    schema = StructType.fromDDL("a double, b boolean, c string")
    rows = coerce_types(raw, schema).collect()
    assert [tuple(r) for r in rows] == [(1.5, True, "x"), (None, False, ""), (None, None, "y")]


def test_union_play_types_tags_rows(spark):
    a = spark.createDataFrame([(1, 5)], "player_id long, poss long")
    b = spark.createDataFrame([(2, 7)], "player_id long, poss long")
    out = feeds.union_play_types({"Isolation": a, "Cut": b}).collect()
    assert sorted((r.player_id, r.play_type) for r in out) == [(1, "Isolation"), (2, "Cut")]


def test_wide_stage_export_has_one_row_per_stage_player(spark, sf001):
    wide = jobs.stage_wide_export(spark, sf001)
    assert wide.count() == jobs.stage_players(spark, sf001).count()
    assert "pt_iso__poss" in wide.columns and "pass__ast" in wide.columns
    assert "lg__h" in wide.columns
