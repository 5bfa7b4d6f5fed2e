"""League shot inputs and the assist point share.

The share of assist points that come from shots after at most one dribble feeds the
playmaking-points formula. It is estimated per season from made shots by play type
(distributed over five shot classes with fixed mixes), the tracked catch-and-shoot and
pull-up totals, and the league's assists. Everything here is keyed by season, so each
result has a handful of rows per season and is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import (ASSIST_RATE, ASSIST_SHARE_BOUNDS, HALF_COURT_SLUGS,
                                 LT_POINTS_PER_MAKE, QUICK_CLASSES, RESIDUAL_POINTS_PER_MAKE,
                                 RESIDUAL_QUICK_SHARE, RESIDUAL_SHARE_MAX, SHOT_CLASSES,
                                 SHOT_MIX, SK, SLUGS, TRANSITION_CS_BOUNDS,
                                 TRANSITION_NON_CS_MIX)
from playvalue.functions.exprs import null_div
from playvalue.sources.feeds import distinct_rows, latest_pull

SHOT_TYPE_CATEGORIES = {"cs": "Catch and Shoot", "pu": "Pull Ups", "lt10": "Less than 10 ft",
                        "other": "Other"}
DRIBBLE_CATEGORIES = {"drib0": ["0 Dribbles"], "drib1": ["1 Dribble"],
                      "drib2plus": ["2 Dribbles", "3-6 Dribbles", "7+ Dribbles"]}


def tracking_totals(shots: DataFrame) -> DataFrame:
    """League made shots by shot type and dribble range from each season's latest pull,
    with the two sanity checks. A category with no rows sums to 0."""
    rows = distinct_rows(latest_pull(shots))

    def total(value: str, categories: list[str]):
        return F.coalesce(F.sum(F.when(F.col("category").isin(*categories), F.col(value))),
                          F.lit(0)).cast("bigint")

    agg = rows.groupBy(*SK).agg(
        total("fgm", [SHOT_TYPE_CATEGORIES["cs"]]).alias("cs_fgm"),
        total("fg3m", [SHOT_TYPE_CATEGORIES["cs"]]).alias("cs_fg3m"),
        total("fgm", [SHOT_TYPE_CATEGORIES["pu"]]).alias("pu_fgm"),
        total("fg3m", [SHOT_TYPE_CATEGORIES["pu"]]).alias("pu_fg3m"),
        total("fgm", [SHOT_TYPE_CATEGORIES["lt10"]]).alias("lt10_fgm"),
        total("fgm", [SHOT_TYPE_CATEGORIES["other"]]).alias("other_fgm"),
        *[total("fgm", cats).alias(f"{name}_fgm") for name, cats in DRIBBLE_CATEGORIES.items()])
    agg = agg.withColumn("total_fgm", F.col("drib0_fgm") + F.col("drib1_fgm")
                         + F.col("drib2plus_fgm"))
    return agg.select(
        *SK, "cs_fgm", "cs_fg3m", "pu_fgm", "pu_fg3m", "lt10_fgm", "other_fgm", "drib0_fgm",
        "drib1_fgm", "drib2plus_fgm", "total_fgm",
        ((F.col("cs_fgm") + F.col("pu_fgm")) < F.col("total_fgm")).alias("check_cs_pu"),
        (F.col("cs_fgm") <= F.col("drib0_fgm")).alias("check_cs_drib0"))


def slug_fgm_wide(consolidated_latest: DataFrame) -> DataFrame:
    """Per season, made shots of each play type as columns ``fgm_<slug>`` (0 when none)."""
    from playvalue.operators.staging import slug_expr
    rows = consolidated_latest.withColumn("slug", slug_expr())
    return rows.groupBy(*SK).agg(*[
        F.coalesce(F.sum(F.when(F.col("slug") == s, F.col("fgm"))), F.lit(0)).cast("bigint")
        .alias(f"fgm_{s}") for s in SLUGS])


def passing_totals_by_season(stage_keys: DataFrame, passing_staged: DataFrame) -> DataFrame:
    """League assists and assist points over the staged passing records of stage players."""
    per_season = passing_staged.groupBy(*SK).agg(
        F.coalesce(F.sum("ast"), F.lit(0)).cast("bigint").alias("total_ast"),
        F.coalesce(F.sum("ast_pts_created"), F.lit(0)).cast("bigint").alias(
            "total_ast_pts_created"))
    seasons = stage_keys.select(*SK).distinct()
    return seasons.join(per_season, on=SK, how="left").fillna(
        0, subset=["total_ast", "total_ast_pts_created"])


def league_shot_inputs(shot_inputs_wide: DataFrame) -> DataFrame:
    """Long form: one row per season and slug with the season's assist totals."""
    return shot_inputs_wide.select(*SK, F.inline(F.array(*[
        F.struct(F.lit(s).alias("slug"), F.col(f"fgm_{s}").alias("fgm")) for s in SLUGS])),
        "total_ast", "total_ast_pts_created")


def _modelled_cs(prefix: str = "fgm_"):
    expr = F.lit(0.0)
    for s in HALF_COURT_SLUGS:
        expr = expr + F.col(f"{prefix}{s}") * F.lit(SHOT_MIX[s][0])
    return expr


def transition_shot_mix(inputs_wide: DataFrame, tracking: DataFrame) -> DataFrame:
    """Share ``c`` of transition makes that are catch-and-shoot: the tracked
    catch-and-shoot makes that the half-court play types do not explain."""
    j = inputs_wide.join(tracking.select(*SK, "cs_fgm"), on=SK)
    modelled = _modelled_cs()
    tr = F.col("fgm_transition")
    c = F.when(tr > 0, F.greatest(F.col("cs_fgm") - F.col("modelled_cs_fgm"), F.lit(0.0)) / tr
               ).otherwise(F.lit(0.0))
    out = j.withColumn("modelled_cs_fgm", modelled).withColumn("c", c)
    lo, hi = TRANSITION_CS_BOUNDS
    return out.select(*SK, "cs_fgm", "modelled_cs_fgm", F.col("fgm_transition").alias(
        "transition_fgm"), "c", ((F.col("c") >= lo) & (F.col("c") <= hi)).alias("c_ok"))


def _class_mix(slug: str, c):
    """The five class shares of a play type; transition's depend on ``c``."""
    if slug != "transition":
        return [F.lit(v) for v in SHOT_MIX[slug]]
    rest = F.lit(1.0) - c
    return [c] + [rest * F.lit(v) for v in TRANSITION_NON_CS_MIX]


def assist_point_share(inputs_wide: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per season: the share of assist points from shots after at most one dribble.

    assisted makes a = FGM x class mix x assist rate; the residual (league assists minus
    every modelled assisted make) counts as quick at a fixed share and points per make.
    ``pct`` is rounded to six places, as the playmaking formula uses it.
    """
    j = inputs_wide.join(tracking, on=SK)
    mix = transition_shot_mix(inputs_wide, tracking).select(*SK, "c", "modelled_cs_fgm",
                                                            "c_ok")
    j = j.join(mix, on=SK)
    cs_ppm = null_div(F.col("cs_fgm") * 2 + F.col("cs_fg3m"), F.col("cs_fgm"))
    pu_ppm = null_div(F.col("pu_fgm") * 2 + F.col("pu_fg3m"), F.col("pu_fgm"))
    ppm = {"cs": cs_ppm, "pu1": pu_ppm, "lt01": F.lit(LT_POINTS_PER_MAKE)}
    classified = F.lit(0.0)
    quick = F.lit(0.0)
    quick_pts = F.lit(0.0)
    for s in SLUGS:
        shares = _class_mix(s, F.col("c"))
        for i, cls in enumerate(SHOT_CLASSES):
            rate = ASSIST_RATE[s][i]
            if rate == 0:
                continue
            a = F.col(f"fgm_{s}") * shares[i] * F.lit(rate)
            classified = classified + a
            if cls in QUICK_CLASSES:
                quick = quick + a
                quick_pts = quick_pts + a * ppm[cls]
    out = (j.withColumn("cs_ppm", cs_ppm).withColumn("pu_ppm", pu_ppm)
           .withColumn("classified_ast", classified)
           .withColumn("quick_ast", quick).withColumn("quick_ast_pts", quick_pts))
    resid = F.col("total_ast") - F.col("classified_ast")
    out = out.withColumn("residual_ast", resid)
    out = out.withColumn("residual_share", null_div(F.col("residual_ast"), F.col("total_ast")))
    out = out.withColumn("pct_ast_fgm_in_pa", null_div(
        F.col("quick_ast") + RESIDUAL_QUICK_SHARE * F.col("residual_ast"), F.col("total_ast")))
    out = out.withColumn("pct_ast_pts_in_pa", null_div(
        F.col("quick_ast_pts") + RESIDUAL_QUICK_SHARE * F.col("residual_ast")
        * RESIDUAL_POINTS_PER_MAKE, F.col("total_ast_pts_created")))
    out = out.withColumn("pct", F.bround("pct_ast_pts_in_pa", 6))
    lo, hi = ASSIST_SHARE_BOUNDS
    return out.select(
        *SK, "c", "cs_ppm", "pu_ppm", "total_ast", "total_ast_pts_created", "classified_ast",
        "quick_ast", "quick_ast_pts", "residual_ast", "residual_share", "pct_ast_fgm_in_pa",
        "pct_ast_pts_in_pa", "pct", F.col("c_ok").alias("transition_cs_ok"),
        (F.col("residual_share") < RESIDUAL_SHARE_MAX).alias("residual_ok"),
        ((F.col("pct_ast_pts_in_pa") >= lo) & (F.col("pct_ast_pts_in_pa") <= hi)).alias(
            "share_ok"))


def reconcile_shot_classes(inputs_wide: DataFrame, tracking: DataFrame) -> DataFrame:
    """Modelled against tracked makes per shot class, with absolute and percent gaps."""
    mix = transition_shot_mix(inputs_wide, tracking).select(*SK, "c")
    j = inputs_wide.join(tracking, on=SK).join(mix, on=SK)
    est = {"cs": F.lit(0.0), "pu": F.lit(0.0), "lt10": F.lit(0.0)}
    for s in SLUGS:
        shares = _class_mix(s, F.col("c"))
        fgm = F.col(f"fgm_{s}")
        est["cs"] = est["cs"] + fgm * shares[0]
        est["pu"] = est["pu"] + fgm * (shares[1] + shares[2])
        est["lt10"] = est["lt10"] + fgm * (shares[3] + shares[4])
    total_est = est["cs"] + est["pu"] + est["lt10"]
    rows = [("catch_and_shoot", est["cs"], F.col("cs_fgm")),
            ("pull_up", est["pu"], F.col("pu_fgm")),
            ("close_range", est["lt10"], F.col("lt10_fgm")),
            ("total_ex_other", total_est, F.col("total_fgm") - F.col("other_fgm"))]
    long = j.select(*SK, F.inline(F.array(*[
        F.struct(F.lit(name).alias("shot_class"), e.cast("double").alias("modelled_fgm"),
                 t.cast("bigint").alias("tracked_fgm")) for name, e, t in rows])))
    gap = F.col("modelled_fgm") - F.col("tracked_fgm")
    return long.withColumn("gap", gap).withColumn(
        "gap_pct", null_div(gap * 100.0, F.col("tracked_fgm")))
