"""All seasons' staging and value model, as one lazily built set of DataFrames.

``SeasonModel(spark, root)`` reads the landed tables under ``root`` and exposes every
intermediate result as a property. Properties return the same DataFrame object on each
access, so a job that uses one result twice gets one plan (and Spark reuses the shared
exchanges) instead of two copies of the lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playvalue.constants import PK, PULL, SK
from playvalue.operators import identity, league, model, shots, snapshots, staging
from playvalue.session import cut_lineage
from playvalue.sources import feeds, league_pages, pbp


_SHARED: dict[tuple, "SeasonModel"] = {}


def shared_model(spark: SparkSession, root: str) -> "SeasonModel":
    """The session's model of the landed tables under ``root`` in their current version.

    Jobs in one session share its written stage tables (staging snapshot, per-player
    model, values), as later phases read a published staging snapshot instead of
    restaging. A change to the landed files gives a new version and a fresh model.
    """
    from playvalue.plans.published import inputs_fingerprint
    key = (spark.sparkContext.applicationId, root, inputs_fingerprint(spark, root))
    model = _SHARED.get(key)
    if model is None:
        model = _SHARED[key] = SeasonModel(spark, root)
    return model


def clear_shared_models() -> None:
    """Forget the session's shared stage tables (the next job rebuilds from the landed
    tables)."""
    _SHARED.clear()
    from playvalue.plans import jobs
    jobs._MASTERS.clear()


class SeasonModel:
    def __init__(self, spark: SparkSession, root: str, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.materialize = materialize

    def _cut(self, df: DataFrame, name: str = "stage", wide: bool = False) -> DataFrame:
        return cut_lineage(df, name, wide) if self.materialize else df

    # ----- landed tables ----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return feeds.read_table(self.spark, self.root, name)

    @cached_property
    def box(self) -> DataFrame:
        return self.table("box_scores")

    @cached_property
    def passing(self) -> DataFrame:
        return self.table("passing_totals")

    @cached_property
    def play_type_rows(self) -> DataFrame:
        return self.table("playtype_rows")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("pbp_payloads")

    @cached_property
    def shots(self) -> DataFrame:
        return self.table("shot_tracking")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("league_pages")

    @cached_property
    def sheets(self) -> DataFrame:
        return self.table("name_sheets")

    # ----- identities -------------------------------------------------------------------
    @cached_property
    def aliases(self) -> DataFrame:
        return self._cut(identity.build_aliases(self.sheets))

    # ----- latest pulls -------------------------------------------------------------------
    @cached_property
    def box_latest(self) -> DataFrame:
        return self._cut(staging.latest_box(self.box))

    @cached_property
    def box_records(self) -> DataFrame:
        return staging.box_players(self.box_latest)

    @cached_property
    def passing_latest_ts(self) -> DataFrame:
        return feeds.latest_fetch(self.passing)

    @cached_property
    def play_types_latest_ts(self) -> DataFrame:
        return feeds.latest_fetch(self.play_type_rows)

    def _latest(self, rows: DataFrame, latest_ts: DataFrame) -> DataFrame:
        """Rows of each season's latest pull; ``latest_ts`` has one row a season."""
        return (rows.join(F.broadcast(latest_ts), on=SK)
                .where(F.col("fetched_at") == F.col("latest_fetched_at")).drop("latest_fetched_at"))

    @cached_property
    def passing_latest(self) -> DataFrame:
        return feeds.distinct_rows(self._latest(self.passing, self.passing_latest_ts))

    @cached_property
    def play_types_known(self) -> DataFrame:
        return staging.known_play_types(self.play_type_rows)

    @cached_property
    def play_types_latest(self) -> DataFrame:
        """Rows with known labels of each season's latest pull, which may be none; repeats are still there."""
        return self._latest(self.play_types_known, self.play_types_latest_ts)

    @cached_property
    def play_types_latest_consolidated(self) -> DataFrame:
        """Stints of each season's latest play-type pull merged per player and type."""
        return self._cut(staging.consolidate_stints(staging.distinct_stints(self.play_types_latest)), "stints")

    @cached_property
    def pbp_pages(self) -> DataFrame:
        return pbp.parse_pages(self.payloads)

    @cached_property
    def pbp_entries(self) -> DataFrame:
        return pbp.flatten_entries(self.pbp_pages)

    @cached_property
    def pbp_resolved(self) -> DataFrame:
        """Every entry of every pull with its player id (NULL when unresolved)."""
        return self._cut(self._resolved(staging.rosters(self.payloads, self.box)))

    def _resolved(self, rosters: DataFrame) -> DataFrame:
        """Entries resolved with each of the box-score pulls that ``rosters`` gives for their pull."""
        used = rosters.select(*SK, F.col("roster_at").alias("fetched_at")).distinct()
        return identity.resolve_pbp_ids(self.pbp_entries.join(F.broadcast(rosters), on=PULL),
                                        self.box.join(F.broadcast(used), on=PULL, how="left_semi"), self.aliases)

    @cached_property
    def pbp_latest_ts(self) -> DataFrame:
        return feeds.latest_fetch(self.payloads)

    @cached_property
    def pbp_resolved_latest(self) -> DataFrame:
        return self._latest(self.pbp_resolved, self.pbp_latest_ts)

    # ----- stage ----------------------------------------------------------------------------
    @cached_property
    def stage(self) -> DataFrame:
        return self._cut(staging.stage_players(self.box_latest, self.passing_latest,
                                               self.play_types_latest,
                                               self.pbp_resolved_latest))

    @cached_property
    def carry_forward(self) -> DataFrame:
        """Stage players missing from a source's latest pull, all three sources."""
        sources = {
            "passing": (self.passing, self.passing_latest_ts),
            "play_types": (self.play_types_known, self.play_types_latest_ts),
            "pbp": (self.pbp_resolved, self.pbp_latest_ts),
        }
        parts = [staging.carry_forward(name, rows.select(*PK, "fetched_at"), latest, self.stage)
                 for name, (rows, latest) in sources.items()]
        return self._cut(parts[0].unionByName(parts[1]).unionByName(parts[2]))

    @cached_property
    def carried(self) -> dict[str, DataFrame]:
        cf = self.carry_forward
        return {name: cf.where(F.col("source") == name) for name in staging.SOURCES}

    @cached_property
    def passing_staged(self) -> DataFrame:
        rows = staging.staged_rows(self.passing, self.carried["passing"], self.passing_latest_ts)
        return staging.staged_passing(rows)

    @cached_property
    def play_types_staged(self) -> DataFrame:
        """A player is in the latest pull or carried, so the merged stints of that pull count as they are."""
        older = staging.carried_rows(self.play_types_known, self.carried["play_types"], self.play_types_latest_ts)
        return self.play_types_latest_consolidated.unionByName(staging.consolidate_stints(staging.distinct_stints(older)))

    @cached_property
    def pbp_staged(self) -> DataFrame:
        rows = staging.staged_rows(self.pbp_resolved.where(F.col("player_id").isNotNull()),
                                   self.carried["pbp"], self.pbp_latest_ts)
        return staging.staged_pbp(rows)

    # ----- season parameters -------------------------------------------------------------
    @cached_property
    def league_averages(self) -> DataFrame:
        return league_pages.league_averages(self.pages)

    @cached_property
    def tracking(self) -> DataFrame:
        return shots.tracking_totals(self.shots)

    @cached_property
    def shot_inputs_wide(self) -> DataFrame:
        fgm = shots.slug_fgm_wide(self.play_types_latest_consolidated)
        totals = shots.passing_totals_by_season(self.stage, self.passing_staged)
        return totals.join(fgm, on=SK, how="left").fillna(0)

    @cached_property
    def assist_share(self) -> DataFrame:
        return self._cut(shots.assist_point_share(self.shot_inputs_wide, self.tracking))

    @cached_property
    def params(self) -> DataFrame:
        """One row per season: h, k and the rounded assist point share ``pct``."""
        seasons = self.stage.select(*SK).distinct()
        return (seasons.join(self.league_averages.select(*SK, "h", "k"), on=SK, how="left")
                .join(self.assist_share.select(*SK, "pct"), on=SK, how="left"))

    # ----- model ----------------------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return self._cut(model.player_base(self.stage, self.box_records,
                                           self.passing_staged, self.pbp_staged))

    @cached_property
    def plays(self) -> DataFrame:
        """Not written: its rows already lie by player when they are summed, so one shuffle does for both."""
        return model.scoring_plays(self.play_types_staged, self.base)

    @cached_property
    def split(self) -> DataFrame:
        split = model.playmaking_split(self.base, model.play_sums(self.plays), self.params)
        return self._cut(split.drop(*model.SUMMED_UP), wide=True)

    @cached_property
    def league(self) -> DataFrame:
        """One row a season, written as every use of the values needs it."""
        return self._cut(model.league_rates(self.split, self.params), "league_rates")

    @cached_property
    def values(self) -> DataFrame:
        """Not written: they follow from ``split`` row by row, and a job that reads a few of the columns computes no others."""
        vals = model.with_gates(model.player_values(self.split, self.league))
        return model.usage_columns(model.floor_raising(vals))

    @cached_property
    def league_table(self) -> DataFrame:
        return league.league_table_columns(self.values)


class MomentModel(SeasonModel):
    """The season model at many moments of its seasons, all in one plan (see ``operators.snapshots``).

    ``moments`` has ``season``, ``season_type`` and ``upto``. A player missing from a source's latest pull is carried
    from any earlier one; if ``moments`` has ``passed``, only from what the last passed moment before staged.
    The ``season`` of every result names the moment: ``snapshots.season_of`` and ``moment_of`` read it.
    """

    def __init__(self, spark: SparkSession, root: str, moments: DataFrame):
        super().__init__(spark, root)
        self.moments = cut_lineage(snapshots.labelled(moments), "moments")
        self.landed = {name: feeds.read_table(spark, root, name).join(F.broadcast(moments.select(*SK).distinct()), SK, "left_semi")
                       for name in feeds.FEED_TABLES}

    def _named(self, latest: DataFrame) -> DataFrame:
        return latest.select(F.col("label").alias("season"), "season_type", F.col("fetched_at").alias("latest_fetched_at"))

    def _pulls(self, name: str) -> DataFrame:
        """The latest pull of a feed at each moment."""
        return cut_lineage(snapshots.latest_as_of(self.landed[name], self.moments), "latest_pulls")

    @cached_property
    def pulls(self) -> dict[str, DataFrame]:
        return {name: self._pulls(name) for name in feeds.FEED_TABLES if name != "league_pages"}

    @cached_property
    def passing_latest_ts(self) -> DataFrame:
        return self._named(self.pulls["passing_totals"])

    @cached_property
    def play_types_latest_ts(self) -> DataFrame:
        return self._named(self.pulls["playtype_rows"])

    @cached_property
    def pbp_latest_ts(self) -> DataFrame:
        return self._named(self.pulls["pbp_payloads"])

    @cached_property
    def box(self) -> DataFrame:
        return snapshots.at_moments(self.landed["box_scores"], F.broadcast(self.pulls["box_scores"]))

    @cached_property
    def shots(self) -> DataFrame:
        return snapshots.at_moments(self.landed["shot_tracking"], F.broadcast(self.pulls["shot_tracking"]))

    @cached_property
    def pages(self) -> DataFrame:
        """Pages stored by the end of a moment's day."""
        pages = self.landed["league_pages"]
        due = pages.join(F.broadcast(self.moments), SK).where(F.to_date("fetched_at") <= F.to_date("upto"))
        return due.withColumn("season", F.col("label")).select(pages.columns)

    @cached_property
    def _entries(self) -> DataFrame:
        """Play-by-play entries with their player, resolved with every roster that some moment needs."""
        pages, box = self.landed["pbp_payloads"], self.landed["box_scores"]
        season = SeasonModel(self.spark, self.root)
        season.payloads, season.box, season.aliases = pages, box, self.aliases
        own = staging.rosters(pages, box)
        now = self.pulls["pbp_payloads"].join(self.pulls["box_scores"].withColumnRenamed("fetched_at", "roster_at"), snapshots.MOMENT)
        return cut_lineage(season._resolved(own.union(now.select(own.columns)).distinct()).where("player_id is not null"), "entries")

    @cached_property
    def wanted(self) -> dict[str, DataFrame]:
        """Per source the pull that each player's rows come from at each moment."""
        feed = {"passing": "passing_totals", "play_types": "playtype_rows", "pbp": "pbp_payloads", "box": "box_scores"}
        entries = self._entries.select(*PK, "fetched_at", "roster_at")
        own = staging.rosters(self.landed["pbp_payloads"], self.landed["box_scores"])
        listed = {"passing": self.landed["passing_totals"], "play_types": staging.known_play_types(self.landed["playtype_rows"]),
                  "box": self.landed["box_scores"], "pbp": entries.join(F.broadcast(own), [*PULL, "roster_at"], "left_semi")}
        rosters = self.pulls["box_scores"].withColumnRenamed("fetched_at", "roster_at")
        latest = {s: F.broadcast(self.pulls[feed[s]]) for s in listed}
        now = {s: rows.join(latest[s], PULL) for s, rows in listed.items() if s != "pbp"}
        now["pbp"] = entries.join(F.broadcast(self.pulls[feed["pbp"]].join(rosters, snapshots.MOMENT)), [*PULL, "roster_at"])
        now = {s: rows.select(*snapshots.MOMENT, "player_id", "fetched_at").distinct() for s, rows in now.items()}
        if "passed" in self.moments.columns:
            found = snapshots.pulls_in_turn(now, self.moments)
        else:
            recent = {s: snapshots.recent_pulls(listed[s], self.moments) for s in staging.SOURCES}
            # Whom the latest pull lists does not depend on an earlier roster.
            found = {s: recent[s].join(latest[s], [*snapshots.MOMENT, "fetched_at"], "left_anti").unionByName(now[s]).groupBy(
                *snapshots.MOMENT, "player_id").agg(F.max("fetched_at").alias("fetched_at")) for s in staging.SOURCES}
        return {s: cut_lineage(rows, f"wanted_{s}") for s, rows in found.items()}

    @cached_property
    def passing(self) -> DataFrame:
        return snapshots.at_moments(self.landed["passing_totals"], self.wanted["passing"])

    @cached_property
    def play_type_rows(self) -> DataFrame:
        return snapshots.at_moments(staging.known_play_types(self.landed["playtype_rows"]), self.wanted["play_types"])

    @cached_property
    def pbp_resolved(self) -> DataFrame:
        """Entries of a moment's latest pull by the box score of that moment, others by that of their own time."""
        own = staging.rosters(self.landed["pbp_payloads"], self.landed["box_scores"])
        latest = self.pulls["pbp_payloads"].join(self.pulls["box_scores"].withColumnRenamed("fetched_at", "roster_at"), snapshots.MOMENT)
        wanted = self.wanted["pbp"].join(F.broadcast(own.withColumnRenamed("roster_at", "own_roster")), PULL).join(
            F.broadcast(latest), [*snapshots.MOMENT, "fetched_at"], "left")
        return self._cut(snapshots.at_moments(self._entries, wanted.select(
            *snapshots.MOMENT, "player_id", "fetched_at", F.coalesce("roster_at", "own_roster").alias("roster_at"))))
