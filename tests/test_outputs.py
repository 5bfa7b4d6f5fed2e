"""Jobs that write files: each write is a committed version that reads back whole."""

import os
import pathlib

from pyspark.sql import functions as F

from playvalue.plans import jobs
from playvalue.sources import feeds, sinks


def test_landing_writes_passing_pulls_and_reports_failures(spark, sf0001, tmp_path):
    out, rep = str(tmp_path / "box"), str(tmp_path / "box_failed")
    rows = jobs.land_box_scores(spark, sf0001, out_dir=out, report_dir=rep)
    first = sinks.latest_version(spark, out)
    jobs.land_box_scores(spark, sf0001, out_dir=out)
    second = sinks.latest_version(spark, out)
    assert first != second
    # Pulls under the policy minimum are not written, so a version may hold no rows:
    # read it with the feed's schema.
    schema = feeds.schema_of("box_scores")
    a = spark.read.schema(schema).parquet(first)
    b = spark.read.schema(schema).parquet(second)
    assert a.count() == b.count() == rows.where("policy_ok").count()
    assert a.exceptAll(b).count() == 0
    failed = spark.read.json(sinks.latest_version(spark, rep))
    assert failed.count() == rows.where(~F.col("policy_ok")).select(
        "season", "season_type", "fetched_at").distinct().count()


def test_reports_and_exports_are_written(spark, sf0001, tmp_path):
    jobs.validate_stage(spark, sf0001, report_dir=str(tmp_path / "validation"))
    jobs.carry_forward_report(spark, sf0001, out_dir=str(tmp_path / "carry"))
    jobs.extract_league_averages(spark, sf0001, report_dir=str(tmp_path / "params"))
    jobs.build_player_aliases(spark, sf0001, out_dir=str(tmp_path / "aliases"))
    jobs.build_master(spark, sf0001, out_dir=str(tmp_path / "site"))
    for sub in ["validation", "carry", "params/league_averages", "aliases/player_aliases",
                "aliases/players", "aliases/alias_collisions", "site/master"]:
        assert sinks.latest_version(spark, str(tmp_path / sub)), sub
    master = spark.read.options(**sinks.CSV_OPTIONS).csv(
        sinks.latest_version(spark, str(tmp_path / "site" / "master")))
    assert len(master.columns) == 151
    assert master.count() == jobs.build_master(spark, sf0001).count()
    carry = spark.read.json(sinks.latest_version(spark, str(tmp_path / "carry")))
    assert "missing_passing_names" in carry.columns
    assert os.path.isdir(str(tmp_path / "params" / "league_averages"))


def test_a_csv_file_is_sorted_as_asked(spark, tmp_path):
    rows = spark.range(200).selectExpr("id", "concat('n', id % 7) as name").repartition(6)
    path = sinks.write_csv(rows, str(tmp_path), order=("name", "id"))
    files = list(pathlib.Path(path.removeprefix("file:")).glob("part-*.csv"))
    lines = [line.split(",") for line in files[0].read_text().splitlines()]
    assert len(files) == 1 and lines[0] == ["id", "name"]
    assert lines[1:] == sorted(lines[1:], key=lambda r: (r[1], int(r[0]))) and len(lines) == 201
