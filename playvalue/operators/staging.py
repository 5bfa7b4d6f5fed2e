"""Staging: from the landed pulls to one staged record per player, season and source.

A season's *stage players* are everyone listed in the latest pull of any feed. A source
(passing, play types, play-by-play; never the box score) that lacks a stage player in its
latest pull is carried forward from the most recent earlier pull that had the player.

Scale notes. The latest-pull filter joins a per-season maximum (a few dozen rows) by
broadcast, so the bulk of every feed is read once and never shuffled for selection. Only
rows of *earlier* pulls of players missing from the latest pull go through a shuffle
join, and the hot player (present in every pull) never reaches that join. Per-player
aggregates are plain ``groupBy`` aggregates, which combine map-side before the shuffle,
so a player holding a large share of the rows does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import FEED_NAMES, PK, PLAY_STATS, PLAY_TYPES, SK, SLUGS
from playvalue.sources.feeds import distinct_rows, latest_fetch, latest_pull

SOURCES = ["passing", "play_types", "pbp"]
PASSING_VALUES = ["gp", "minutes", "ast", "ft_ast", "secondary_ast", "potential_ast",
                  "ast_pts_created", "ast_adj", "passes_made", "passes_received"]
PBP_COUNTS = ["games_played", "minutes", "off_poss", "points", "assists", "turnovers",
              "bad_pass_turnovers", "bad_pass_oob_turnovers"]


# ----- play types ---------------------------------------------------------------------------
def known_play_types(rows: DataFrame) -> DataFrame:
    """Rows whose label is exactly one of the eleven play types (case and spaces count)."""
    return rows.where(F.col("play_type").isin(*FEED_NAMES))


def slug_expr(column: str = "play_type"):
    expr = F.lit(None).cast("string")
    for feed, slug, _, _ in reversed(PLAY_TYPES):
        expr = F.when(F.col(column) == feed, F.lit(slug)).otherwise(expr)
    return expr


def _rate_from_biggest_stint(rate: str):
    """The rate of the stint with the most possessions among stints where it is known;
    ties go to the greater team abbreviation, then the greater value."""
    ranked = F.when(F.col(rate).isNotNull(),
                    F.struct(F.col("poss"), F.col("team_abbreviation"), F.col(rate).alias("v")))
    return F.max(ranked).getField("v").alias(rate)


STINT_VALUES = ["team_abbreviation", "gp", "poss", "pts", "fgm", "fga", "tov_poss_pct", "score_poss_pct", "percentile"]


def distinct_stints(rows: DataFrame) -> DataFrame:
    """Play-type rows without exact repeats, with what ``consolidate_stints`` reads of them.

    The rows of a player's play type in a season meet in one place and are merged there too, so they are shuffled once.
    The other columns only tell rows apart and travel as one hash.
    """
    used = [*PK, "play_type", *STINT_VALUES]
    rest = [c for c in rows.columns if c not in used]
    told_apart = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])  # a hash alone passes over nulls
    return rows.select(*used, told_apart.alias("_rest")).repartition(*PK, "play_type").dropDuplicates().drop("_rest")


def consolidate_stints(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per player and play type: counts summed over team stints, rates from the
    biggest stint, PPP recomputed and rounded half to even."""
    keys = keys or PK
    agg = rows.groupBy(*keys, "play_type").agg(
        *[F.sum(c).alias(c) for c in ["gp", "poss", "pts", "fgm", "fga"]],
        _rate_from_biggest_stint("tov_poss_pct"),
        _rate_from_biggest_stint("score_poss_pct"),
        _rate_from_biggest_stint("percentile"),
        F.count(F.lit(1)).alias("n_stints"))
    ppp = F.when(F.col("poss") != 0, F.bround(F.col("pts") / F.col("poss"), 3))
    return agg.withColumn("ppp", ppp)


def pivot_play_types(consolidated: DataFrame) -> DataFrame:
    """Long to wide: one row per player, one struct column per play-type slug.

    A single aggregate with one conditional ``max`` per slug replaces a pivot with a
    discovery pass; the slug list is fixed.
    """
    fields = [F.col(name).cast(kind).alias(name) for name, kind in PLAY_STATS]
    with_slug = consolidated.withColumn("slug", slug_expr()).withColumn("_s", F.struct(*fields))
    return with_slug.groupBy(*PK).agg(
        *[F.max(F.when(F.col("slug") == s, F.col("_s"))).alias(s) for s in SLUGS])


def unpivot_play_types(wide: DataFrame) -> DataFrame:
    """Wide to long: one row per player and slug whose struct has a non-null poss."""
    stats = [name for name, _ in PLAY_STATS]
    long = wide.select(*PK, F.inline(F.array(*[
        F.struct(F.lit(s).alias("slug"), *[F.col(f"{s}.{n}").alias(n) for n in stats])
        for s in SLUGS])))
    return long.where(F.col("poss").isNotNull())


# ----- latest pulls and stage players --------------------------------------------------------
def latest_box(box: DataFrame) -> DataFrame:
    return distinct_rows(latest_pull(box))


def counted_box_rows(box: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The box-score row of each player (and pull, if ``keys`` say so) that counts, with all its columns."""
    keys = keys or PK
    values = [c for c in box.columns if c not in keys]
    order = F.struct(F.coalesce(-F.col("gp"), F.lit(1)), F.coalesce(-F.col("minutes"), F.lit(1.0)),
                     F.col("player_name").isNull(), "player_name", "team_abbreviation", "team_id", "age", "pts", "ast", "tov")
    return box.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_b")).select(*keys, "_b.*")


def box_players(latest_box_rows: DataFrame) -> DataFrame:
    """One box record per player; of several rows that with most games counts whole, then
    that with most minutes, then that with the alphabetically first name."""
    kept = ["gp", "minutes", "player_name", "team_abbreviation", "team_id"]
    return counted_box_rows(latest_box_rows.select(*PK, *kept, "age", "pts", "ast", "tov")).select(*PK, *kept)


def stage_players(box_latest: DataFrame, passing_latest: DataFrame,
                  play_types_latest: DataFrame, pbp_latest_resolved: DataFrame) -> DataFrame:
    """Everyone listed in any feed's latest pull, with where they appear and the box name."""
    def ids(df, flag):
        return df.select(*PK).distinct().withColumn("src", F.lit(flag))
    present = (ids(box_latest, "box").unionByName(ids(passing_latest, "passing"))
               .unionByName(ids(play_types_latest, "play_types"))
               .unionByName(ids(pbp_latest_resolved.where(F.col("player_id").isNotNull()), "pbp")))
    flags = present.groupBy(*PK).agg(
        *[F.bool_or(F.col("src") == s).alias(f"in_{s}") for s in
          ["box", "passing", "play_types", "pbp"]])
    names = box_players(box_latest).select(*PK, "player_name")
    return flags.join(names, on=PK, how="left").select(
        *PK, "player_name", "in_box", "in_passing", "in_play_types", "in_pbp")


def rosters(payloads: DataFrame, box: DataFrame) -> DataFrame:
    """For each play-by-play pull the box-score pull (``roster_at``) whose players its names may mean.

    A season's latest pull takes the latest box pull, an earlier one the last box pull not after it. One
    row a pull on either side; ``roster_at`` lies before all pulls where there is no such box pull.
    """
    pulls = payloads.select(*SK, "fetched_at").distinct().join(F.broadcast(latest_fetch(payloads)), on=SK)
    boxes = box.select(*SK, F.col("fetched_at").alias("box_at")).distinct()
    fits = (F.col("fetched_at") == F.col("latest_fetched_at")) | (F.col("box_at") <= F.col("fetched_at"))
    return pulls.join(F.broadcast(boxes), on=SK, how="left").groupBy(*SK, "fetched_at").agg(
        F.coalesce(F.max(F.when(fits, F.col("box_at"))), F.timestamp_seconds(F.lit(0))).alias("roster_at"))


# ----- carry forward -----------------------------------------------------------------------
def carry_forward(source: str, all_rows: DataFrame, latest_ts: DataFrame,
                  stage: DataFrame) -> DataFrame:
    """Stage players missing from ``source``'s latest pull, and where to carry them from.

    ``all_rows`` holds (season, season_type, player_id, fetched_at) for every pull of the
    source. The last pull that listed a player is a max per player; when it is older than
    the season's latest pull the source is carried from it. Carrying never expires, and a
    player absent from every latest pull is not a stage player, so is never restored.
    """
    last_seen = (all_rows.where(F.col("player_id").isNotNull())
                 .groupBy(*PK).agg(F.max("fetched_at").alias("last_seen")))
    j = (stage.select(*PK).join(last_seen, on=PK, how="left")
         .join(F.broadcast(latest_ts), on=SK, how="left"))
    missing = j.where(F.col("latest_fetched_at").isNull() | F.col("last_seen").isNull()
                      | (F.col("last_seen") < F.col("latest_fetched_at")))
    return missing.select(
        *PK, F.lit(source).alias("source"), F.col("last_seen").isNotNull().alias("carried"),
        F.col("last_seen").alias("carried_from"))


def staged_rows(rows: DataFrame, carried: DataFrame, latest_ts: DataFrame) -> DataFrame:
    """Rows a stage snapshot holds for one source: the latest pull, plus each carried
    player's rows from the pull it is carried from (flagged ``carried_forward``).

    ``latest_ts`` names the source's latest pull of each season, which ``rows`` may lack."""
    latest = rows.join(F.broadcast(latest_ts), on=SK).where("fetched_at = latest_fetched_at").drop("latest_fetched_at")
    return latest.withColumn("carried_forward", F.lit(False)).unionByName(
        carried_rows(rows, carried, latest_ts).withColumn("carried_forward", F.lit(True)))


def carried_rows(rows: DataFrame, carried: DataFrame, latest_ts: DataFrame) -> DataFrame:
    """Rows of the carried players, each from the pull that they are carried from."""
    keys = carried.where("carried").select(*PK, F.col("carried_from").alias("fetched_at"))
    older = rows.join(F.broadcast(latest_ts), on=SK).where("fetched_at < latest_fetched_at").drop("latest_fetched_at")
    return older.join(keys, on=[*PK, "fetched_at"], how="left_semi")


def staged_passing(passing_rows: DataFrame) -> DataFrame:
    """One passing record per staged player. Two differing rows for one player in a pull
    (seen when a value is missing from one of them) merge column-wise, known values
    winning."""
    return passing_rows.groupBy(*PK).agg(
        *[F.max(c).alias(c) for c in PASSING_VALUES],
        F.bool_or("carried_forward").alias("passing_carried_forward"))


def staged_pbp(entries: DataFrame) -> DataFrame:
    """One play-by-play record per staged player; several entries are summed."""
    return entries.groupBy(*PK).agg(
        *[F.sum(c).alias(c) for c in PBP_COUNTS],
        F.bool_or("carried_forward").alias("pbp_carried_forward"))


def prefix_columns(df: DataFrame, prefix: str, keep: list[str] | None = None) -> DataFrame:
    """Namespace every column except ``keep`` by its source prefix."""
    keep = keep if keep is not None else PK
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def wide_stage(stage: DataFrame, box: DataFrame, passing: DataFrame, pbp: DataFrame,
               play_types_wide: DataFrame, params: DataFrame) -> DataFrame:
    """The staging snapshot in its wide export form: one row per stage player with
    source-prefixed columns (``box__``, ``pass__``, ``pbp__``, ``pt_<slug>__``, ``lg__``).

    Play types arrive already pivoted (one struct per slug); their fields are flattened
    here, so the export keeps the nine statistics of each play type as columns.
    """
    pt_cols = [F.col(f"{s}.{name}").alias(f"pt_{s}__{name}") for s in SLUGS
               for name, _ in PLAY_STATS]
    pt = play_types_wide.select(*PK, *pt_cols)
    out = (stage.join(prefix_columns(box, "box__"), on=PK, how="left")
           .join(prefix_columns(passing, "pass__"), on=PK, how="left")
           .join(prefix_columns(pbp, "pbp__"), on=PK, how="left")
           .join(pt, on=PK, how="left")
           .join(F.broadcast(prefix_columns(params, "lg__", keep=["season", "season_type"])),
                 on=["season", "season_type"], how="left"))
    return out
