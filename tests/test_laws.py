"""Laws the jobs promise, checked on the sf0.01 table set."""

import pytest
from pyspark.sql import functions as F

from playvalue.constants import CONTRACT_LABELS
from playvalue.operators import views
from playvalue.plans import jobs
from playvalue.plans.season_model import SeasonModel
from playvalue.sources import sinks


@pytest.fixture(scope="module")
def model(spark, sf001):
    return SeasonModel(spark, sf001)


def test_league_table_has_contract_columns(model):
    lt = model.league_table
    assert lt.columns == CONTRACT_LABELS + ["player_id"]
    assert lt.count() > 0


def test_transition_parts_add_up(model):
    v = model.values.where(F.col("tr_pc").isNotNull())
    err = v.agg(F.max(F.abs(F.col("tr_pc") - F.col("sc_pc") - F.col("pm_pc")))).collect()[0][0]
    assert err < 1e-9


@pytest.mark.parametrize("check", ["check_identities", "check_gating", "check_rates",
                                   "reconcile_totals", "check_structure"])
def test_league_table_checks_pass(spark, sf001, check):
    # "All" ignores Passing by design, so a player with every category but no passing
    # plays is reported by the gating check; that report is data, not a model defect.
    out = getattr(jobs, check)(spark, sf001)
    bad = out.where(~F.col("ok") & (F.col("check_name") != "all implies parts")).collect()
    assert bad == []


def test_all_flag_report_matches_rows(spark, sf001, model):
    report = jobs.check_gating(spark, sf001).where(F.col("check_name") == "all implies parts")
    failed = report.agg(F.sum("n_failed")).collect()[0][0]
    direct = model.values.where(F.col("has_all") & ~F.col("has_passing")
                                & F.col("player_name").isNotNull()
                                & (F.trim("player_name") != "")).count()
    assert failed == direct


def test_carry_forward_report_adds_up(spark, sf001):
    rows = jobs.carry_forward_report(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.missing_count == r.carried_count + r.not_found_count
        assert sorted(r.carried_ids + r.not_found_ids) == r.missing_ids


def test_unpivot_inverts_pivot(spark, sf001):
    back = jobs.unpivot_play_types(spark, sf001)
    direct = jobs.consolidate_stints(spark, sf001).where(F.col("poss").isNotNull())
    assert back.count() == direct.count()
    keyed = back.select("season", "season_type", "player_id", "poss")
    assert keyed.exceptAll(direct.select("season", "season_type", "player_id", "poss")).count() == 0


def test_pages_partition_the_leaderboard(spark, sf001):
    board = jobs.category_leaderboard(spark, sf001).collect()
    ranks = [r["rank"] for r in board]
    assert sorted(ranks) == list(range(1, len(board) + 1))
    pages = []
    for p in range(1, (len(board) + 24) // 25 + 2):
        pages += jobs.paginate_leaderboard(spark, sf001, page=p).collect()
    assert sorted(map(tuple, pages)) == sorted(map(tuple, board))


def test_global_rank_is_consecutive(spark):
    df = spark.range(0, 5000, 1, 7).withColumn("v", (F.col("id") * 7919) % 1000)
    ranked = views.global_rank(df, [F.desc("v"), F.asc("id")]).collect()
    ordered = sorted(ranked, key=lambda r: (-r.v, r.id))
    assert [r["rank"] for r in ordered] == list(range(1, 5001))


def test_export_round_trip(spark, sf001, tmp_path):
    lt = jobs._lt(spark, sf001)
    version = sinks.export_season_csv(lt, str(tmp_path / "csv"))
    assert sinks.latest_version(spark, str(tmp_path / "csv")) == version
    back = sinks.read_season_csv(spark, version)
    original = lt.select(*[F.col(f"`{c}`") for c in CONTRACT_LABELS])
    assert back.count() == original.count()
    assert original.exceptAll(back).count() == 0


def test_search_ignores_case_and_order(spark, sf001):
    a = jobs.search_players(spark, sf001, text="Regular JR").collect()
    b = jobs.search_players(spark, sf001, text="jr regular").collect()
    assert sorted(a) == sorted(b) and a


def test_offball_leaders_ranked(spark, sf001):
    rows = jobs.offball_spacing_leaders(spark, sf001).collect()
    by_season = {}
    for r in rows:
        by_season.setdefault((r.season, r.season_type), []).append(r)
    for group in by_season.values():
        group.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in group] == list(range(1, len(group) + 1))
        values = [r.space_plays_per_game for r in group]
        assert values == sorted(values, reverse=True)
        assert len(group) <= 25
