"""Serving queries over the league table (columns carry their contract labels).

Volume filters, unit selection, rankings, ranges for shading and reshaped datasets for
charts. Rankings over a single season or team use a window over that bounded slice; the
all-seasons leaderboard is ranked with :func:`global_rank`, which never sends the whole
table through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playvalue.constants import FLOOR_MIN_POSS, GROUP_LABEL, UNITS, pc_label
from playvalue.session import cut_lineage

CATEGORY_GROUPS = ["On-ball", "Off-ball: Partner", "Off-ball: Space", "Off-ball: Crash",
                   "Transition", "Total"]
MIN_TOTAL_PLAYS = 150
ROSTER_GROUPS = [("on_ball", "On-ball"), ("partner", "Off-ball: Partner"),
                 ("space", "Off-ball: Space"), ("crash", "Off-ball: Crash"),
                 ("transition", "Transition"), ("total", "Total")]


def L(label: str) -> Column:
    """A league-table column by its contract label."""
    return F.col(f"`{label}`")


def pc_g_label(group_label: str) -> str:
    return "Total PC/g (ex. floor raising)" if group_label == "Total" else f"{group_label} PC/g"


def qualified(df: DataFrame) -> DataFrame:
    """Possessions of at least 600; a missing value fails."""
    return df.where(L("Possessions") >= FLOOR_MIN_POSS)


def enough_plays(df: DataFrame) -> DataFrame:
    """Total plays (per game x games) of at least 150; a missing value fails."""
    return df.where(L("Total Plays/g") * L("Games") >= MIN_TOTAL_PLAYS)


def consistent(df: DataFrame) -> DataFrame:
    """Drop rows with spacing points but no spacing plays (blanks read as 0)."""
    bad = (F.coalesce(L("Off-ball: Space PRF/g"), F.lit(0.0)) > 0) & (
        F.coalesce(L("Off-ball: Space Plays/g"), F.lit(0.0)) == 0)
    return df.where(~bad)


def with_default_season(df: DataFrame, season: str | None, season_type: str) -> DataFrame:
    """Rows of one season; without ``season`` the latest season of ``season_type``."""
    rows = df.where(L("Season type") == season_type)
    if season is not None:
        return rows.where(L("Year") == season)
    latest = rows.agg(F.max(L("Year")).alias("_latest"))
    return rows.join(F.broadcast(latest), L("Year") == F.col("_latest")).drop("_latest")


def unit_columns(unit: str) -> list[Column]:
    """The role columns of one unit (/g, /36 or /75), floor-adjusted where defined."""
    u = unit
    cols = [L(f"{label} PRF/{u}").alias(f"{key}_prf") for key, label in ROSTER_GROUPS]
    cols += [L(pc_label("on_ball", u, True)).alias("on_ball_pc_adj")]
    cols += [L(f"{label} PC/{u}").alias(f"{key}_pc") for key, label in ROSTER_GROUPS
             if key not in ("on_ball", "total")]
    cols += [L(pc_label("total", u, True)).alias("total_pc_adj"),
             L(f"Scoring PC/{u}").alias("scoring_pc"),
             L(f"Playmaking PC/{u}").alias("playmaking_pc"),
             L(f"Floor raising PC/{u}").alias("floor_raising_pc")]
    return cols


ROLE_COLUMN_ORDER = ["on_ball_prf", "partner_prf", "space_prf", "crash_prf", "transition_prf",
                     "total_prf", "on_ball_pc_adj", "partner_pc", "space_pc", "crash_pc",
                     "transition_pc", "total_pc_adj", "scoring_pc", "playmaking_pc",
                     "floor_raising_pc"]


def ranked_slice(df: DataFrame, order: list[Column]) -> DataFrame:
    """1-based rank over an already bounded slice (one season or one team)."""
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of every row under ``order`` without a single-task window.

    The rows are range-partitioned and sorted, tagged with a partition-ordered id and
    written once; each row's rank is its position in its partition plus the number of rows
    in earlier partitions (a table with one row per partition, broadcast).
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()),
                         "ranked")
    tagged = tagged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_part", "_offset")), on="_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("int")).drop(
        "_mid", "_part", "_idx", "_offset")


def group_rank(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of every row within its ``keys``, however many rows a group has."""
    placed = global_rank(df, [*map(F.asc, keys), *order], "_place")
    firsts = placed.groupBy(*keys).agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), on=keys).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def role_table(df: DataFrame, unit: str) -> DataFrame:
    base = df.select(L("Player").alias("Player"), L("Tm").alias("Tm"),
                     L("Games").alias("Games"), L("Possessions").alias("Possessions"),
                     L("player_id").alias("_pid"), *unit_columns(unit))
    ranked = global_rank(base, [F.desc_nulls_last("total_pc_adj"), F.asc("Player"),
                                F.asc("Tm"), F.asc("_pid")])
    return ranked.select("rank", "Player", "Tm", "Games", "Possessions", *ROLE_COLUMN_ORDER)


def season_summary(lt: DataFrame, season: str | None = None,
                   season_type: str = "Regular Season", unit: str = "g") -> DataFrame:
    return role_table(qualified(with_default_season(lt, season, season_type)), unit)


def team_roster(lt: DataFrame, team: str | None = "All", season: str | None = None,
                season_type: str = "Regular Season", unit: str = "g") -> DataFrame:
    rows = qualified(with_default_season(lt, season, season_type))
    if team is not None and team != "All":
        rows = rows.where(L("Tm") == team)
    return role_table(rows, unit)


def _category_rows(lt: DataFrame, category: str) -> DataFrame:
    if category not in CATEGORY_GROUPS:
        raise ValueError(f"unknown category {category!r}")
    rows = consistent(enough_plays(lt))
    return rows.select(
        L("Player").alias("Player"), L("Year").alias("Year"),
        L("Season type").alias("season_type"), L("Tm").alias("Tm"),
        L(f"{category} PRF/g").alias("prf_g"), L(f"{category} Plays/g").alias("plays_g"),
        L(f"{category} rORTG").alias("rortg"), L(pc_g_label(category)).alias("pc_g"),
        L("player_id").alias("_pid"))


def leaderboard_order() -> list[Column]:
    return [F.desc_nulls_last("pc_g"), F.asc("Player"), F.asc("Year"),
            F.asc("season_type"), F.asc("Tm"), F.asc("_pid")]
LEADERBOARD_COLUMNS = ["rank", "Player", "Year", "season_type", "Tm", "prf_g", "plays_g",
                       "rortg", "pc_g"]


def category_leaderboard(lt: DataFrame, category: str = "Total") -> DataFrame:
    ranked = global_rank(_category_rows(lt, category), leaderboard_order())
    return ranked.select(*LEADERBOARD_COLUMNS)


def paginate(lt: DataFrame, category: str = "Total", page: int = 1, size: int = 25
             ) -> DataFrame:
    """One page of the leaderboard: a top-(page x size) sort, then the page's rows."""
    if page < 1:
        raise ValueError("pages are 1-based")
    top = _category_rows(lt, category).orderBy(*leaderboard_order()).limit(page * size)
    ranked = ranked_slice(top, leaderboard_order())
    return ranked.where(F.col("rank") > (page - 1) * size).select(*LEADERBOARD_COLUMNS)


def custom_table(lt: DataFrame, columns: list[str], criteria: Column | None = None,
                 order: list[Column] | None = None) -> DataFrame:
    """User-chosen columns and conditions (Spark columns over contract labels) on top of
    the leaderboard volume filters, ranked by ``order`` (default: first chosen metric)."""
    rows = consistent(enough_plays(lt))
    if criteria is not None:
        rows = rows.where(criteria)
    keys = ["Player", "Year", "Season type", "Tm"]
    chosen = keys + [c for c in columns if c not in keys]
    out = rows.select(*[L(c).alias(c) for c in chosen], L("player_id").alias("_pid"))
    metrics = [c for c in chosen if c not in keys]
    order = order or ([F.desc_nulls_last(L(metrics[0]))] if metrics else [])
    order = order + [F.asc(L(k)) for k in keys] + [F.asc("_pid")]
    return global_rank(out, order).select("rank", *[L(c).alias(c) for c in chosen])


def team_summary(lt: DataFrame, team: str | None = None, season: str | None = None,
                 season_type: str = "Regular Season", measure: str = "PC/g") -> DataFrame:
    if measure not in ("PC/g", "rORTG"):
        raise ValueError("measure is 'PC/g' or 'rORTG'")
    rows = enough_plays(with_default_season(lt, season, season_type))
    if team is None:
        first = rows.agg(F.min(L("Tm")).alias("_team"))
        rows = rows.join(F.broadcast(first), L("Tm") == F.col("_team")).drop("_team")
    else:
        rows = rows.where(L("Tm") == team)

    def measure_of(label):
        return L(pc_g_label(label)) if measure == "PC/g" else L(f"{label} rORTG")
    out = rows.select(L("Player").alias("Player"), L("Total PRF/g").alias("total_prf_g"),
                      *[measure_of(label).alias(key) for key, label in ROSTER_GROUPS],
                      L("player_id").alias("_pid"))
    ranked = ranked_slice(out, [F.desc_nulls_last("total_prf_g"), F.asc("Player"),
                                F.asc("_pid")])
    return ranked.select("rank", "Player", "total_prf_g", "on_ball", "partner", "space",
                         "crash", "transition", "total")


def most_seasons_player(lt: DataFrame) -> DataFrame:
    """One row: the player id with the most league-table rows (smallest id on ties)."""
    return (lt.groupBy(L("player_id").alias("player_id")).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc("player_id")).limit(1).select("player_id"))


def _one_player(lt: DataFrame, player_id: int | None) -> DataFrame:
    if player_id is not None:
        return lt.where(L("player_id") == player_id)
    pick = most_seasons_player(lt).withColumnRenamed("player_id", "_pick")
    return lt.join(F.broadcast(pick), L("player_id") == F.col("_pick")).drop("_pick")


def player_career(lt: DataFrame, player_id: int | None = None) -> DataFrame:
    rows = _one_player(lt, player_id)
    out = rows.select(L("Year").alias("Year"), L("Season type").alias("season_type"),
                      L("Tm").alias("Tm"), L("Games").alias("Games"),
                      L("Possessions").alias("Possessions"),
                      L("Total PRF/g").alias("total_prf_g"),
                      L("Total Plays/g").alias("total_plays_g"),
                      L("Total rORTG").alias("total_rortg"),
                      L("Total PC/g (floor raising adj.)").alias("total_pc_adj_g"))
    regular_first = F.when(F.col("season_type") == "Regular Season", 0).otherwise(1)
    return out.orderBy("Year", regular_first, "season_type")


def player_role_profile(lt: DataFrame, player_id: int | None = None,
                        season: str | None = None,
                        season_type: str = "Regular Season") -> DataFrame:
    rows = _one_player(lt, player_id).where(L("Season type") == season_type)
    if season is not None:
        rows = rows.where(L("Year") == season)
    else:
        latest = rows.agg(F.max(L("Year")).alias("_y"))
        rows = rows.join(F.broadcast(latest), L("Year") == F.col("_y")).drop("_y")
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("role_group"), L(f"{g} PRF/g").alias("prf_g"),
                 L(f"{g} Plays/g").alias("plays_g"), L(f"{g} rORTG").alias("rortg"),
                 L(pc_g_label(g)).alias("pc_g"), F.lit(i).alias("_pos"))
        for i, g in enumerate(CATEGORY_GROUPS)])))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in
                                           ["prf_g", "plays_g", "rortg", "pc_g"]])
    return long.withColumn("in_chart", (F.col("role_group") != "Total") & complete).orderBy(
        "_pos").drop("_pos")


def scatter_dataset(lt: DataFrame, x: str = "Total Plays/g", y: str = "Total rORTG",
                    size: str = "Total PRF/g", season: str = "All") -> DataFrame:
    rows = consistent(enough_plays(lt))
    if season != "All":
        rows = rows.where(L("Year") == season)
    rows = rows.where(L(x).isNotNull() & L(y).isNotNull() & L(size).isNotNull())
    for axis in (x, y):
        if axis.endswith(" rORTG"):
            group = axis[: -len(" rORTG")]
            rows = rows.where(L(f"{group} Plays/g") >= 2)
    out = rows.select(L("Player").alias("Player"), L("Year").alias("Year"),
                      L("Season type").alias("season_type"), L("Tm").alias("Tm"),
                      L(x).alias("x"), L(y).alias("y"), L(size).alias("size"))
    bounds = out.agg(F.min("size").alias("size_min"), F.max("size").alias("size_max"),
                     F.lit(1).alias("_one"))
    return (out.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), on="_one", how="left")
            .drop("_one"))


def shaded_metrics() -> list[tuple[str, str, str]]:
    """(metric label, kind, group label) for the columns that tables shade by value."""
    out = []
    for g in CATEGORY_GROUPS:
        key = [k for k, v in GROUP_LABEL.items() if v == g][0]
        for u in UNITS:
            out.append((f"{g} PRF/{u}", "prf", g))
        for u in UNITS:
            adjusted = key in ("on_ball", "total")
            out.append((pc_label(key, u, adjusted), "pc", g))
        out.append((f"{g} rORTG", "rortg", g))
    return out


def metric_ranges(lt: DataFrame, profile: str = "season") -> DataFrame:
    """Minimum and maximum of each shaded metric over its eligible rows (one pass)."""
    if profile == "season":
        pc_rows = L("Possessions") >= FLOOR_MIN_POSS
    elif profile == "career":
        bad = (F.coalesce(L("Off-ball: Space PRF/g"), F.lit(0.0)) > 0) & (
            F.coalesce(L("Off-ball: Space Plays/g"), F.lit(0.0)) == 0)
        pc_rows = (L("Total Plays/g") * L("Games") >= MIN_TOTAL_PLAYS) & ~bad
    else:
        raise ValueError("profile is 'season' or 'career'")
    aggs = []
    metrics = shaded_metrics()
    for i, (label, kind, group) in enumerate(metrics):
        if kind == "prf":
            eligible = F.lit(True)
        elif kind == "pc":
            eligible = pc_rows
        else:
            eligible = pc_rows & (L(f"{group} Plays/g") >= 5)
        v = F.when(eligible, L(label))
        aggs += [F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.count(v).alias(f"n{i}")]
    wide = lt.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("metric"), F.lit(kind).alias("kind"),
                 F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value"),
                 F.col(f"n{i}").cast("bigint").alias("n_rows"))
        for i, (label, kind, _) in enumerate(metrics)])))


def heat_scores(lt: DataFrame) -> DataFrame:
    """Shading score of every shaded value: linear in [0, 1] for PRF, zero-centred in
    [-1, 1] for PC and rating. Ranges (one row per metric) are broadcast."""
    ranges = metric_ranges(lt, "season")
    metrics = shaded_metrics()
    long = lt.select(L("Player").alias("Player"), L("Year").alias("Year"),
                     L("Season type").alias("season_type"), L("Tm").alias("Tm"),
                     F.inline(F.array(*[
                         F.struct(F.lit(label).alias("metric"), L(label).alias("value"),
                                  L(f"{group} Plays/g").alias("_plays"))
                         for label, _, group in metrics])))
    long = long.where(F.col("value").isNotNull()).join(F.broadcast(ranges), on="metric")
    v, lo, hi = F.col("value"), F.col("min_value"), F.col("max_value")
    linear = F.when(hi != lo, F.least(F.greatest((v - lo) / (hi - lo), F.lit(0.0)),
                                      F.lit(1.0)))
    diverging = (F.when(v == 0, F.lit(0.0))
                 .when(v > 0, F.when(hi > 0, F.least(v, hi) / hi))
                 .otherwise(F.when(lo < 0, -F.greatest(v, lo) / lo)))
    score = (F.when(F.col("kind") == "prf", linear)
             .when((F.col("kind") == "rortg") & (F.col("_plays") < 1), F.lit(None))
             .otherwise(diverging))
    return long.select("Player", "Year", "season_type", "Tm", "metric", "value",
                       score.cast("double").alias("score"))


def facet_values(lt: DataFrame) -> DataFrame:
    facets = [("season", "Year"), ("team", "Tm"), ("player", "Player")]
    long = lt.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("facet"), L(label).alias("value"))
        for name, label in facets])))
    non_blank = F.col("value").isNotNull() & ~F.col("value").rlike(r"^[\s\p{Z}]*$")
    return long.where(non_blank).distinct().orderBy("facet", "value")


def best_seasons(lt: DataFrame, n: int = 15) -> DataFrame:
    """Each player's 1st..n-th best regular-season adjusted Total PC/g as columns.

    The top-n per player is a group limit over a per-player window; a player has a
    bounded number of seasons, and the limit is applied before the final shuffle.
    """
    value = L("Total PC/g (floor raising adj.)")
    rows = lt.where((L("Season type") == "Regular Season") & value.isNotNull()).select(
        L("player_id").alias("player_id"), L("Player").alias("Player"),
        L("Year").alias("Year"), value.alias("v"))
    per_player = rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.max(F.struct("Year", "Player")).getField("Player").alias("Player"))
    w = Window.partitionBy("player_id").orderBy(F.desc("v"), F.asc("Year"))
    top = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    wide = top.groupBy("player_id").agg(*[F.max(F.when(F.col("_r") == i, F.col("v"))).alias(
        f"best_{i}") for i in range(1, n + 1)])
    return per_player.join(wide, on="player_id").select(
        "player_id", "Player", F.col("n_seasons").cast("bigint"),
        *[f"best_{i}" for i in range(1, n + 1)])


def all_time_peaks(best: DataFrame, k: int = 5) -> DataFrame:
    top = [F.col(f"best_{i}") for i in range(1, k + 1)]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in top])
    count = F.least(F.col("n_seasons"), F.lit(k)).cast("double")
    out = best.select("player_id", "Player", "n_seasons", (total / count).alias("peak"))
    ranked = global_rank(out, [F.desc_nulls_last("peak"), F.asc("player_id")])
    return ranked.select("rank", "player_id", "Player", "n_seasons", "peak")


def search_rows(lt: DataFrame, text: str) -> DataFrame:
    words = [w.lower() for w in text.split()]
    hay = F.lower(F.concat_ws(" ", *[F.coalesce(L(c), F.lit("")) for c in
                                     ["Player", "Tm", "Year", "Season type"]]))
    cond = reduce(lambda a, b: a & b, [hay.contains(w) for w in words], F.lit(True))
    return lt.where(cond).select(L("Player").alias("Player"), L("Year").alias("Year"),
                                 L("Season type").alias("season_type"), L("Tm").alias("Tm"))


def legacy_view(lt: DataFrame) -> DataFrame:
    """The 35-column player-season table older pages read: name, season, games, total plays,
    and per role PRF, its baseline (PRF - PC), plays, rating and PC per game."""
    cols = [L("Player"), L("Year"), F.concat_ws(" ", L("Player"), L("Year")).alias("Player Year"),
            L("Games"), (L("Total Plays/g") * L("Games")).alias("Total plays")]
    for g in CATEGORY_GROUPS:
        pc = L(pc_g_label(g))
        baseline = "On-ball PRF baseline" if g == "On-ball" else f"{g} PRF/g baseline"
        cols += [L(f"{g} PRF/g"), (L(f"{g} PRF/g") - pc).alias(baseline), L(f"{g} Plays/g"),
                 L(f"{g} rORTG"), pc.alias(f"{g} PC/g")]
    return lt.select(*cols)


def team_season_totals(lt: DataFrame) -> DataFrame:
    """Sums over each team's player rows, one row per role: per-game figures times games.

    A traded player counts for the team in ``Tm``; players without one form a team of their own.
    """
    roles = F.explode(F.array(*[F.struct(
        F.lit(g).alias("role_group"), L(f"{g} Plays/g").alias("plays"), L(f"{g} PRF/g").alias("prf"), L(pc_g_label(g)).alias("pc"))
        for g in CATEGORY_GROUPS]))
    rows = lt.select(L("Year").alias("season"), L("Season type").alias("season_type"), L("Tm").alias("Tm"), L("Games").alias("games"), roles.alias("r"))
    total = lambda name: F.coalesce(F.sum(F.col(f"r.{name}") * F.col("games")), F.lit(0.0)).alias(name)
    sums = rows.groupBy("season", "season_type", "Tm", "r.role_group").agg(
        F.count("r.plays").alias("n_players"), total("prf"), total("plays"), total("pc"))
    return sums.withColumn("rortg", F.when(F.col("plays") > 0, 100 * F.col("pc") / F.col("plays")))
