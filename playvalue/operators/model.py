"""The role-based value model: from staged records to points created per player.

Plan shape. Nothing in the per-player formulas needs a league aggregate except through
a handful of per-season scalars, so the model is three projections over one wide row
per player, separated by two per-season aggregates:

1. ``player_base`` + ``play_sums`` -> ``playmaking_split``: volumes, turnovers and the
   playmaking split per player (no league input besides the season parameters).
2. ``league_rates``: one ``groupBy(season, season_type)`` over those rows gives every
   league rate and baseline. It has one row per season, so it is broadcast back.
3. ``player_values``: points above baseline, playmaking allocation, transition value and
   the role roll-ups, as column arithmetic.

League values are never computed with a window partitioned by season, which would send a
whole season to one task; the aggregate combines map-side instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playvalue.constants import (CATEGORY_SLUGS, FLAG_OF_SLUG, FLOOR_MIN_POSS, FLOOR_MODEL,
                                 ON_BALL_SHARE_SCALE,
                                 FT_AST_NO_SHOT_SHARE, HALF_COURT_SLUGS, HC_MODEL,
                                 HC_SHARE_MAX, HC_SHARE_MIN, HCS_SLUGS, OBS_SLUGS,
                                 PADDING_PLAYS, PK, POINTS_PER_FT_AST, SK, SLUGS, TR_MODEL,
                                 UNITS)
from playvalue.functions.exprs import clamp, null_div, strict_min, unit_divisor, zero
from playvalue.operators.staging import slug_expr

PLAY_FIELDS = ["pts", "poss", "sp", "st", "tt", "fgm"]
#: Columns of ``playmaking_split`` that no league rate or value reads.
SUMMED_UP = [f"{s}_fgm" for s in SLUGS] + [f"{s}_tt" for s in HALF_COURT_SLUGS] + [
    "ast", "ast_adj", "secondary_ast", "potential_ast", "ast_pts_created", "bad_pass_turnovers", "bad_pass_oob_turnovers",
    "bad", "f", "pct", "turnovers", "bad_pass_tovs", "scoring_tov_share"]


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


# ----- stage 1: per-player volumes ---------------------------------------------------------
def player_base(stage: DataFrame, box: DataFrame, passing: DataFrame,
                pbp: DataFrame) -> DataFrame:
    """One row per stage player with box, passing and play-by-play values and the
    share of turnovers that are not bad passes (not clamped, so it can be negative)."""
    b = box.select(*PK, "gp", "minutes", "team_abbreviation")
    p = passing.select(*PK, "ast", "ast_adj", "secondary_ast", "potential_ast",
                       "ast_pts_created", "passing_carried_forward")
    q = pbp.select(*PK, "turnovers", "off_poss", "bad_pass_turnovers",
                   "bad_pass_oob_turnovers", "pbp_carried_forward")
    out = (stage.join(b, on=PK, how="left").join(p, on=PK, how="left")
           .join(q, on=PK, how="left"))
    bad = (F.coalesce("bad_pass_turnovers", F.lit(0))
           + F.coalesce("bad_pass_oob_turnovers", F.lit(0))).cast("bigint")
    share = F.when(F.col("turnovers") > 0,
                   (F.col("turnovers") - F.col("bad_pass_tovs")) / F.col("turnovers")
                   ).otherwise(F.lit(0.0))
    return out.withColumn("bad_pass_tovs", bad).withColumn("scoring_tov_share", share)


def scoring_plays(consolidated: DataFrame, base: DataFrame) -> DataFrame:
    """Per staged player and play type: turnovers split into scoring and playmaking ones,
    and scoring plays. Rounding is half to even, as pandas and Python round."""
    rows = (consolidated.where(F.col("poss").isNotNull())
            .withColumn("slug", slug_expr())
            .join(base.select(*PK, F.col("scoring_tov_share").alias("_share")), on=PK,
                  how="left"))
    tov_total = F.bround(F.col("tov_poss_pct") * F.col("poss"), 0)
    rows = rows.withColumn("tov_total", tov_total)
    rows = rows.withColumn("scoring_tovs", F.bround(
        F.col("tov_total") * F.coalesce("_share", F.lit(0.0)), 0))
    rows = rows.withColumn("scoring_plays",
                           F.col("poss") - F.col("tov_total") + F.col("scoring_tovs"))
    rows = rows.withColumn("tr_pm_tovs", F.when(
        F.col("slug") == "transition", F.col("tov_total") - F.col("scoring_tovs")))
    return rows.drop("_share")


def play_sums(plays: DataFrame) -> DataFrame:
    """Wide per-player view of the play-type rows: ``<slug>_<field>`` and ``<slug>_has``.

    Each player has at most one row per slug, so ``max`` just picks it. The narrow rows are
    shuffled, not half-filled wide ones, which would not fit in memory before the shuffle.
    """
    src = {"pts": "pts", "poss": "poss", "sp": "scoring_plays", "st": "scoring_tovs",
           "tt": "tov_total", "fgm": "fgm"}
    aggs = []
    for s in SLUGS:
        is_s = F.col("slug") == s
        aggs.append(F.bool_or(is_s).alias(f"{s}_has"))
        for field in PLAY_FIELDS:
            aggs.append(F.max(F.when(is_s, F.col(src[field]))).alias(f"{s}_{field}"))
    aggs.append(F.max(F.when(F.col("slug") == "transition", F.col("tr_pm_tovs"))).alias(
        "transition_pm_tovs"))
    return plays.select(*PK, "slug", *src.values(), "tr_pm_tovs").repartition(*PK).groupBy(*PK).agg(*aggs)


def playmaking_split(base: DataFrame, sums: DataFrame, params: DataFrame) -> DataFrame:
    """Playmaking volume (free-throw assists, plays, turnovers, points) and the split of
    playmaking plays between half court and transition from the two fixed models.

    ``params`` has one row per season with ``h``, ``k`` and the assist point share
    ``pct``; it is broadcast.
    """
    out = base.join(sums, on=PK, how="left").join(F.broadcast(params), on=SK, how="left")
    out = out.withColumns({f"{s}_has": F.coalesce(f"{s}_has", F.lit(False)) for s in SLUGS})
    ft = F.greatest(zero("ast_adj") - zero("ast") - zero("secondary_ast"), F.lit(0.0))
    bad = F.col("bad_pass_tovs").cast("double")
    hcs = _sum([zero(f"{s}_sp") for s in HCS_SLUGS])
    trs = zero("transition_sp")
    out = out.withColumns({
        "ft": ft,
        "bad": bad,
        "obs": _sum([zero(f"{s}_sp") for s in OBS_SLUGS]),
        "hcs": hcs,
        "trs": trs,
        "hc_share": F.when(hcs + trs > 0, clamp(hcs / (hcs + trs), HC_SHARE_MIN, HC_SHARE_MAX)
                           ).otherwise(F.lit(HC_SHARE_MIN)),
    })
    x = zero("potential_ast") + FT_AST_NO_SHOT_SHARE * F.col("ft")
    out = out.withColumns({
        "x": x,
        "t": x + F.col("bad"),
        "hc_pm_tovs": F.col("bad") - F.least(zero("transition_pm_tovs"), F.col("bad")),
        "pass_tovs": F.greatest(F.col("bad") - zero("transition_tt"), F.lit(0.0)),
        "p": zero("ast_pts_created") * F.col("pct") + POINTS_PER_FT_AST * F.col("ft"),
    })
    a, b, c, d = HC_MODEL
    hc_c = F.lit(a) + b * F.col("t") + c * F.col("obs") + d * F.col("hc_share")
    a2, b2, c2, d2 = TR_MODEL
    tr_c = F.lit(a2) + b2 * F.col("trs") + c2 * F.col("t") + d2 * F.col("hc_share")
    out = out.withColumns({
        "hc_c": F.least(F.greatest(hc_c, F.lit(0.0)), F.col("t")),
        "tr_c": F.least(F.greatest(tr_c, F.lit(0.0)), F.col("t")),
    })
    est = F.col("hc_c") + F.col("tr_c")
    out = out.withColumn("f", F.when(est > 0, F.col("t") / est).otherwise(F.lit(0.0)))
    return out.withColumns({"hc_f": F.col("hc_c") * F.col("f"),
                            "tr_f": F.col("tr_c") * F.col("f")})


# ----- stage 2: league rates ---------------------------------------------------------------
def league_rates(players: DataFrame, params: DataFrame) -> DataFrame:
    """Every league-wide rate of a season, from one aggregate over the player rows.

    tr_ppp, tr_tov: transition points and turnovers per possession; tr_freq: mean
    transition scoring plays per 100 possessions; ratio = tr_ppp / h; l: league points per
    playmaking action; r: on-ball turnover rate; h_tov = h + r k; base_<slug>: baseline
    points per scoring play of each half-court play type, floored at h.
    """
    tr_freq_item = F.when(F.col("transition_sp").isNotNull() & (F.col("off_poss") > 0),
                          100.0 * F.col("transition_sp") / F.col("off_poss"))
    aggs = [
        F.sum("transition_pts").alias("_tr_pts"),
        F.sum("transition_poss").alias("_tr_poss"),
        F.sum("transition_tt").alias("_tr_tt"),
        F.avg(tr_freq_item).alias("tr_freq"),
        F.count_if(F.col("transition_has")).alias("n_transition"),
        F.sum("p").alias("_sum_p"), F.sum("x").alias("_sum_x"),
        F.sum(_sum([zero(f"{s}_st") for s in OBS_SLUGS])).alias("_obs_tovs"),
        F.sum("pass_tovs").alias("_pass_tovs"),
        F.sum("obs").alias("_obs"), F.sum("hc_c").alias("_hc_c"),
    ]
    for s in HALF_COURT_SLUGS:
        aggs += [F.sum(f"{s}_pts").alias(f"_pts_{s}"), F.sum(f"{s}_sp").alias(f"_sp_{s}"),
                 F.count_if(F.col(f"{s}_has")).alias(f"n_{s}")]
    agg = players.groupBy(*SK).agg(*aggs)
    agg = agg.join(F.broadcast(params.select(*SK, "h", "k")), on=SK, how="left")
    h = F.col("h")
    out = agg.withColumn("tr_ppp", null_div("_tr_pts", "_tr_poss"))
    out = out.withColumn("tr_tov", null_div("_tr_tt", "_tr_poss"))
    out = out.withColumn("ratio", null_div("tr_ppp", "h"))
    out = out.withColumn("l", F.when(F.col("_sum_x") > 0, F.col("_sum_p") / F.col("_sum_x")))
    denom = F.col("_obs") + F.col("_hc_c")
    out = out.withColumn("r", F.when(denom > 0, (zero("_obs_tovs") + zero("_pass_tovs"))
                                     / denom).otherwise(F.lit(0.0)))
    out = out.withColumn("h_tov", h + F.col("r") * F.col("k"))
    for s in HALF_COURT_SLUGS:
        plays = F.col(f"_sp_{s}")
        league_ppp = F.coalesce(F.col(f"_pts_{s}"), F.lit(0)) / plays
        if s == "offrebound":
            base = h
        else:
            base = F.when(plays.isNull() | (plays == 0), h).otherwise(F.greatest(h, league_ppp))
        out = out.withColumn(f"base_{s}", F.when(h.isNotNull(), base))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


# ----- stage 3: values ----------------------------------------------------------------------
def points_above_baseline(slug: str) -> Column:
    """pab = pts + (scoring_tovs - poss r) k - base scoring_plays; NULL without plays."""
    pab = (F.col(f"{slug}_pts") + (F.col(f"{slug}_st") - F.col(f"{slug}_poss") * F.col("r"))
           * F.col("k") - F.col(f"base_{slug}") * F.col(f"{slug}_sp"))
    return F.when(F.col(f"{slug}_sp").isNotNull(), pab)


def player_values(players: DataFrame, league: DataFrame) -> DataFrame:
    """Points above baseline, playmaking allocation, transition value and role roll-ups.

    The projections are grouped by dependency level (one ``withColumns`` per level), which
    keeps the analysed plan small however many columns the model adds.
    """
    lg_cols = ["tr_ppp", "tr_tov", "tr_freq", "ratio", "l", "r", "h_tov"] + [
        f"base_{s}" for s in HALF_COURT_SLUGS]
    out = players.join(F.broadcast(league.select(*SK, *lg_cols)), on=SK, how="left")
    k = F.col("k")
    # level 1: per-play-type value, playmaking denominator, padded efficiency
    level1 = {}
    for s in HALF_COURT_SLUGS:
        level1[f"{s}_pab"] = points_above_baseline(s)
    level1["d"] = F.col("tr_f") * F.col("ratio") + F.col("hc_f")
    level1["padded"] = F.when(F.col("x") > 0, (PADDING_PLAYS * F.col("l") + F.col("p"))
                              / (F.col("x") + PADDING_PLAYS)).otherwise(F.lit(0.0))
    out = out.withColumns(level1)
    # level 2: category sums and the playmaking allocation
    level2 = {}
    for cat, slugs in CATEGORY_SLUGS.items():
        level2[f"{cat}_has"] = _any([F.col(f"{s}_has") for s in slugs])
        level2[f"{cat}_pts"] = _sum([zero(f"{s}_pts") for s in slugs])
        level2[f"{cat}_plays"] = _sum([zero(f"{s}_sp") for s in slugs])
        level2[f"{cat}_tovs"] = _sum([zero(f"{s}_st") for s in slugs])
        level2[f"{cat}_pab"] = _sum([zero(f"{s}_pab") for s in slugs])
    level2["all_pts"] = _sum([zero(f"{sl}_pts") for sl in SLUGS])
    pos = F.col("d") > 0
    level2["hc_pts"] = F.when(pos, F.col("hc_f") * F.col("p") / F.col("d")).otherwise(
        F.lit(0.0))
    level2["tr_pts"] = F.when(pos, F.col("tr_f") * F.col("p") / F.col("d") * F.col("ratio")
                              ).otherwise(F.lit(0.0))
    level2["hc_pad"] = F.when(pos, F.col("padded") * F.col("x") / F.col("d")).otherwise(
        F.lit(0.0))
    has_tr = F.col("transition_has")
    tr_plays = F.col("transition_sp") + F.col("tr_f")
    level2["tr_plays"] = F.when(has_tr, tr_plays)
    level2["q"] = F.when(has_tr, F.when(F.col("off_poss") > 0, 100.0 * tr_plays
                                        / F.col("off_poss")).otherwise(F.lit(0.0)))
    out = out.withColumns(level2)
    raw = [f"{sl}_{f}" for sl in HALF_COURT_SLUGS for f in ("pts", "poss", "st", "tt", "fgm")]
    raw += [f"base_{sl}" for sl in HALF_COURT_SLUGS] + ["transition_fgm"]
    raw += ["ast", "ast_adj", "secondary_ast", "potential_ast", "ast_pts_created",
            "bad_pass_turnovers", "bad_pass_oob_turnovers", "ft", "bad", "obs", "hcs", "trs",
            "hc_share", "hc_c", "tr_c", "f", "pass_tovs"]
    out = out.drop(*[c for c in raw if c in out.columns])
    # level 3: half-court playmaking value and the blended transition baseline
    u = strict_min(F.col("q"), F.col("tr_freq"))
    b = F.when(F.col("q") > 0, (u * F.col("tr_ppp") + (F.col("q") - u) * F.col("h"))
               / F.col("q")).otherwise(F.col("tr_ppp"))
    out = out.withColumns({
        "hc_pab": F.col("hc_pad") * (F.col("hc_f") - F.col("hc_pm_tovs"))
        + F.col("hc_pm_tovs") * k - F.col("hc_f") * F.col("h_tov"),
        "b": F.when(has_tr, b),
    })
    # level 4: transition value, split into scoring and playmaking parts
    xt = F.col("transition_poss") * F.col("tr_tov")
    x_pm = F.col("tr_f") * F.col("tr_tov")
    out = out.withColumns({
        "sc_pc": F.when(has_tr, (F.col("transition_pts") + k * F.col("transition_st"))
                        - (F.col("b") * F.col("transition_sp") + k * (xt - x_pm))),
        "pm_pc": F.when(has_tr, (F.col("tr_pts") + k * F.col("transition_pm_tovs"))
                        - (F.col("b") * F.col("tr_f") + k * x_pm)),
        "tr_pc": F.when(has_tr, (F.col("transition_pts") + F.col("tr_pts")
                                 + k * F.col("transition_tt"))
                        - (F.col("b") * F.col("tr_plays") + k * xt)),
        "tr_prf": F.when(has_tr, F.col("transition_pts") + F.col("tr_pts")),
    })
    return rollups(out)


def rollups(out: DataFrame) -> DataFrame:
    """Role groups: PRF (points responsible for), plays and PC (points created).

    Absent parts count 0 and no presence gate applies here; gates apply to the rates.
    """
    groups = {
        "on_ball": (F.col("on_ball_pts") + zero("hc_pts"), F.col("on_ball_plays") + zero("hc_f"),
                    F.col("on_ball_pab") + zero("hc_pab")),
        "partner": (F.col("partner_pts"), F.col("partner_plays"), F.col("partner_pab")),
        "space": (F.col("space_pts"), F.col("space_plays"), F.col("space_pab")),
        "crash": (F.col("crash_pts"), F.col("crash_plays"), F.col("crash_pab")),
        "transition": (zero("tr_prf"), zero("tr_plays"), zero("sc_pc") + zero("pm_pc")),
    }
    level1 = {}
    for g, (prf, plays, pc) in groups.items():
        level1[f"g_{g}_prf"] = prf.cast("double")
        level1[f"g_{g}_plays"] = plays.cast("double")
        level1[f"g_{g}_pc"] = pc.cast("double")
    level1["g_scoring_prf"] = F.col("all_pts")
    level1["g_scoring_plays"] = _sum([zero(f"{s}_sp") for s in SLUGS])
    level1["g_scoring_pc"] = _sum([zero(f"{s}_pab") for s in HALF_COURT_SLUGS]) + zero("sc_pc")
    level1["g_playmaking_prf"] = zero("hc_pts") + zero("tr_pts")
    level1["g_playmaking_plays"] = F.col("t")
    level1["g_playmaking_pc"] = zero("hc_pab") + zero("pm_pc")
    out = out.withColumns(level1)
    out = out.drop(*[f"{sl}_sp" for sl in SLUGS if sl != "transition"])
    for name, parts in [("off_ball", ["partner", "space", "crash"]),
                        ("half_court", ["on_ball", "off_ball"]),
                        ("total", ["half_court", "transition"])]:
        out = out.withColumns({f"g_{name}_{m}": _sum([F.col(f"g_{p}_{m}") for p in parts])
                               for m in ["prf", "plays", "pc"]})
    return presence_flags(out)


def presence_flags(out: DataFrame) -> DataFrame:
    flags = {flag: F.coalesce(F.col(f"{s}_has"), F.lit(False))
             for s, flag in FLAG_OF_SLUG.items()}
    flags["has_passing"] = F.col("t") > 0
    out = out.withColumns(flags)
    out = out.withColumns({
        "has_on_ball": _any([F.col(FLAG_OF_SLUG[s]) for s in CATEGORY_SLUGS["on_ball"]]),
        "has_partner": F.col("has_roll_and_pop") | F.col("has_handoff"),
        "has_space": F.col("has_spot_up") | F.col("has_off_screen"),
        "has_crash": F.col("has_open_rim") | F.col("has_putbacks"),
    })
    five = [F.col(c) for c in ["has_on_ball", "has_partner", "has_space", "has_crash",
                               "has_transition"]]
    return out.withColumns({"has_any": _any(five),
                            "has_all": reduce(lambda a, b: a & b, five)})


GATES = {
    "on_ball": "has_on_ball", "partner": "has_partner", "space": "has_space",
    "crash": "has_crash", "transition": "has_transition", "off_ball": "_gate_off_ball",
    "half_court": "_gate_half_court", "total": "has_any", "scoring": "has_any",
    "playmaking": "has_on_ball",
}


def with_gates(out: DataFrame) -> DataFrame:
    off_ball = F.col("has_partner") | F.col("has_space") | F.col("has_crash")
    return out.withColumns({"_gate_off_ball": off_ball,
                            "_gate_half_court": F.col("has_on_ball") | off_ball})


def rate(group: str, measure: str, unit: str) -> Column:
    """Gated per-unit rate of a group total (NULL when the gate is false)."""
    return F.when(F.col(GATES[group]), F.col(f"g_{group}_{measure}") / unit_divisor(unit))


def rating(group: str) -> Column:
    plays = F.col(f"g_{group}_plays")
    return F.when(F.col(GATES[group]) & (plays > 0), 100.0 * F.col(f"g_{group}_pc") / plays)


# ----- floor raising ------------------------------------------------------------------------
def floor_raising(players: DataFrame) -> DataFrame:
    """Adds ``onball_plays`` and ``floor_<unit>``: the quadratic bonus for absorbing on-ball
    volume, centred on the mean over the season's on-ball players with 600+ possessions.

    The centring means come from one per-season aggregate joined back by broadcast.
    """
    a, b, c = FLOOR_MODEL
    out = players.withColumn("onball_plays", F.when(
        F.col("has_on_ball"), F.col("on_ball_plays") + F.col("hc_f")))
    raws = {}
    for u in UNITS:
        v = F.col("onball_plays") / unit_divisor(u)
        raws[f"_raw_{u}"] = F.lit(a) + b * v + c * v * v
    out = out.withColumns(raws)
    qualified = F.col("off_poss") >= FLOOR_MIN_POSS
    means = out.groupBy(*SK).agg(*[F.avg(F.when(qualified, F.col(f"_raw_{u}"))).alias(
        f"_mean_{u}") for u in UNITS])
    out = out.join(F.broadcast(means), on=SK, how="left")
    out = out.withColumns({f"floor_{u}": F.col(f"_raw_{u}") - F.col(f"_mean_{u}")
                           for u in UNITS})
    return out.drop(*[f"_raw_{u}" for u in UNITS], *[f"_mean_{u}" for u in UNITS])


def usage_columns(out: DataFrame) -> DataFrame:
    """Creation usage per 100 possessions, on-ball share, on-ball playmaking ratio and the
    playmaking fraction of all plays."""
    poss = F.when(F.col("off_poss").isNotNull(), F.greatest(
        F.col("off_poss").cast("double"), F.lit(1e-9)))
    mins36 = unit_divisor("36")

    def usage(group, gate):
        return F.when(F.col(gate), 100.0 * F.col(f"g_{group}_plays") / poss)
    return out.withColumns({
        "total_usage": usage("total", "has_any"),
        "on_ball_usage": usage("on_ball", "has_on_ball"),
        "off_ball_usage": usage("off_ball", "_gate_off_ball"),
        "transition_usage": usage("transition", "has_transition"),
        "on_ball_share": F.when(F.col("has_on_ball"), 100.0 * (F.col("g_on_ball_plays") / mins36)
                                / ON_BALL_SHARE_SCALE),
        "on_ball_playmaking_ratio": F.when(
            F.col("has_on_ball") & (F.col("g_on_ball_plays") > 0),
            100.0 * F.col("hc_f") / F.col("g_on_ball_plays")),
        "pct_playmaking": F.when(F.col("has_any") & (F.col("g_total_plays") > 0),
                                 F.col("t") / F.col("g_total_plays")),
    })
