"""Hand-worked values of the model formulas on one made-up player."""

import pytest
from pyspark.sql import functions as F

from playvalue.constants import SLUGS
from playvalue.operators import model, shots


def _one(spark, **cols):
    names = list(cols)
    return spark.createDataFrame([tuple(cols.values())], names)


def test_scoring_plays_rounds_half_to_even(spark):
    consolidated = _one(spark, season="2024-25", season_type="Regular Season",
                        player_id=1, play_type="Spotup", poss=50, pts=55, fgm=20,
                        tov_poss_pct=0.1)
    base = _one(spark, season="2024-25", season_type="Regular Season", player_id=1,
                scoring_tov_share=0.5)
    row = model.scoring_plays(consolidated, base).collect()[0]
    assert (row.tov_total, row.scoring_tovs, row.scoring_plays) == (5.0, 2.0, 47.0)
    assert row.slug == "spotup" and row.tr_pm_tovs is None


def _split_inputs(spark):
    key = dict(season="2024-25", season_type="Regular Season", player_id=1)
    base = _one(spark, **key, ast=0, ast_adj=0, secondary_ast=0, potential_ast=500,
                ast_pts_created=0, bad_pass_tovs=0)
    sp = {s: 0.0 for s in SLUGS}
    sp.update(iso=300.0, spotup=100.0, transition=100.0)
    sums = {**key}
    for s in SLUGS:
        sums[f"{s}_has"] = s in ("iso", "spotup", "transition")
        sums[f"{s}_sp"] = sp[s]
    sums.update(transition_pm_tovs=0.0, transition_tt=0.0)
    params = _one(spark, season="2024-25", season_type="Regular Season", h=0.979, k=-0.32863,
                  pct=0.75)
    return base, _one(spark, **sums), params


def test_playmaking_split_models(spark):
    row = model.playmaking_split(*_split_inputs(spark)).collect()[0]
    assert (row.obs, row.hcs, row.trs, row.t) == (300.0, 400.0, 100.0, 500.0)
    assert row.hc_c == pytest.approx(416.827479, abs=1e-6)
    assert row.tr_c == pytest.approx(83.126918, abs=1e-6)
    assert row.hc_f == pytest.approx(416.865500, abs=1e-6)
    assert row.tr_f == pytest.approx(83.134500, abs=1e-6)


def test_scoring_value_example(spark):
    key = dict(season="s", season_type="t", player_id=1)
    players = spark.createDataFrame([(*key.values(), 55, 50, 2.0, 47.0)],
                                    "season string, season_type string, player_id long, "
                                    "spotup_pts long, spotup_poss long, spotup_st double, "
                                    "spotup_sp double")
    lg = players.select("season", "season_type").withColumns(
        {"r": F.lit(0.09), "k": F.lit(-0.32863), "base_spotup": F.lit(1.0)})
    pab = players.join(lg, ["season", "season_type"]).select(
        model.points_above_baseline("spotup")).collect()[0][0]
    assert pab == pytest.approx(8.821575, abs=1e-6)


def test_assist_point_share_of_post_ups(spark):
    """100 made post-ups: 2, 2.1, 1, 21 and 15 of the five classes are assisted, 41.1 in all."""
    season = {"season": "2020-21", "season_type": "Regular Season"}
    inputs = _one(spark, **season, total_ast=50.0, total_ast_pts_created=100.0,
                  **{f"fgm_{s}": 100.0 if s == "postup" else 0.0 for s in SLUGS})
    tracking = _one(spark, **season, cs_fgm=10, cs_fg3m=5, pu_fgm=10, pu_fg3m=1)
    row = shots.assist_point_share(inputs, tracking).first()
    assert row.classified_ast == pytest.approx(41.1)
    assert row.quick_ast == pytest.approx(2 + 2.1 + 21)
    assert row.quick_ast_pts == pytest.approx(2 * 2.5 + 2.1 * 2.1 + 21 * 2)
    assert row.residual_share == pytest.approx(8.9 / 50) and row.residual_ok
    assert row.pct_ast_fgm_in_pa == pytest.approx(0.5999)
    assert row.pct == pytest.approx(0.62179) and not row.share_ok


def test_transition_catch_and_shoot_share_is_what_half_court_leaves(spark):
    season = {"season": "2020-21", "season_type": "Regular Season"}
    inputs = _one(spark, **season, **{f"fgm_{s}": {"postup": 100.0, "transition": 40.0}.get(s, 0.0) for s in SLUGS})
    row = shots.transition_shot_mix(inputs, _one(spark, **season, cs_fgm=10)).first()
    assert (row.modelled_cs_fgm, row.c, row.c_ok) == (pytest.approx(2.0), pytest.approx(8 / 40), True)
