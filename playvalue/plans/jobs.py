"""Jobs over the landed tables. Each function takes (spark, root) -- ``root`` is the
folder holding the landed tables -- and returns a DataFrame; optional keyword arguments
choose parameters or an output folder for the job's files."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playvalue.constants import (CATEGORY_SLUGS, CONTRACT_LABELS, GROUP_LABEL,
                                 HALF_COURT_SLUGS, PK, PULL, ROLE_GROUPS, SK, UNITS)
from playvalue.functions.exprs import is_blank
from playvalue.functions.names import cleaned
from playvalue.operators import golden as quality_golden
from playvalue.operators import identity, landing, model, quality, shots, similar, spelling, staging, views
from playvalue.operators import master as master_ops
from playvalue.plans.season_model import SeasonModel, shared_model
from playvalue.session import cut_lineage
from playvalue.sources import feeds, league_pages, pbp, sinks


def _model(spark: SparkSession, root: str) -> SeasonModel:
    return shared_model(spark, root)


# ===== identities ================================================================================
def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct player-name spelling in the name sheets and box scores, repaired,
    accent-folded, and with its alphanumeric matching key."""
    sheets = feeds.read_table(spark, root, "name_sheets")
    box = feeds.read_table(spark, root, "box_scores")
    values = reduce(DataFrame.unionByName, [
        sheets.select(F.col(c).alias("raw_name")) for c in
        ["bbi_name", "pbp_name", "synergy_name", "nba_name"]] + [
        box.select(F.col("player_name").alias("raw_name"))])
    return identity.clean_names(values)


def build_player_aliases(spark: SparkSession, root: str, out_dir: str | None = None,
                         sheets_folder: str | None = None) -> DataFrame:
    """The alias table: each provider spelling mapped to one canonical player.

    Sheets come from the landed ``name_sheets`` table, or with ``sheets_folder`` straight
    from the yearly CSV files. Collisions are reported (``alias_collisions``) before the
    first spelling per key is kept. With ``out_dir``, writes the alias table, the player
    dimension and the collisions as CSV."""
    if sheets_folder:
        from playvalue.sources.name_sheets import read_name_sheets
        sheets = read_name_sheets(spark, sheets_folder)
        full = identity.build_aliases(sheets)
    else:
        sheets = feeds.read_table(spark, root, "name_sheets")
        full = _model(spark, root).aliases
    aliases = full.select("player_key", "display_name", "source", "source_name", "source_key")
    if out_dir:
        sinks.write_csv(identity.alias_collisions(sheets).withColumn(
            "player_keys", F.concat_ws("|", "player_keys")), f"{out_dir}/alias_collisions")
        sinks.write_csv(aliases, f"{out_dir}/player_aliases")
        sinks.write_csv(identity.player_dimension(full), f"{out_dir}/players", order=("display_name", "player_key"))
    return aliases


def player_dimension(spark: SparkSession, root: str) -> DataFrame:
    return identity.player_dimension(_model(spark, root).aliases)


def alias_collisions(spark: SparkSession, root: str) -> DataFrame:
    return identity.alias_collisions(feeds.read_table(spark, root, "name_sheets"))


def _latest_box_named(m: SeasonModel) -> DataFrame:
    return m.box_latest.where(~is_blank("player_name"))


def canonical_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Box-score names of each season's latest pull replaced by their canonical name."""
    m = _model(spark, root)
    names = _latest_box_named(m).select(*PK, "player_name").distinct()
    out = identity.canonicalize(names, "player_name", m.aliases)
    return out.select(*PK, "player_name", "source_key", "canonical_name", "matched")


def unmapped_names(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Box-score names whose key no alias carries; written as CSV with ``out_dir``."""
    m = _model(spark, root)
    out = identity.unmapped_names(m.box_latest, "player_name", m.aliases, SK)
    out = out.select(*SK, "player_name", "source_key")
    if out_dir:
        sinks.write_csv(out, f"{out_dir}/unmapped_names")
    return out


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Player ids listed with two or more distinct rows in a season's latest box pull."""
    m = _model(spark, root)
    return (m.box_latest.groupBy(*PK).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1).select(*PK, "n_rows"))


def season_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Season labels as start year, file year, folder slug and short label."""
    keys = reduce(DataFrame.unionByName, [
        feeds.read_table(spark, root, t).select(*SK) for t in feeds.FEED_TABLES]).distinct()
    start = F.substring("season", 1, 4).try_cast("int")
    regular = F.col("season_type") == "Regular Season"
    return keys.select(
        *SK, start.alias("start_year"), (start + 1).alias("file_year"),
        F.when(regular, "regular").otherwise("playoffs").alias("season_slug"),
        F.when(regular, "RS").otherwise("Playoffs").alias("type_label"))


def resolve_player_ids(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return m.pbp_resolved_latest.where(F.col("player_id").isNotNull()).select(
        *SK, "payload_id", "name", "entity_id", "player_id", "via")


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return (m.pbp_resolved_latest.where(F.col("player_id").isNull() & F.col("name").isNotNull())
            .select(*SK, "name").distinct())


def suggest_name_aliases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Known players of close spelling for every feed name that no alias covers; written as CSV for review with ``out_dir``."""
    m = _model(spark, root)
    box = unmapped_names(spark, root).select(F.col("player_name").alias("name"), F.lit(True).alias("in_box"), F.lit(False).alias("in_pbp"))
    pbp = unresolved_names(spark, root).select("name", F.lit(False).alias("in_box"), F.lit(True).alias("in_pbp"))
    names = box.union(pbp).groupBy("name").agg(F.bool_or("in_box").alias("in_box"), F.bool_or("in_pbp").alias("in_pbp"))
    names = names.select("*", cleaned("name")["match_key"].alias("source_key"),
                         cleaned(F.regexp_replace("name", r"\([^()]*\)", ""))["match_key"].alias("compared_key")).where("source_key != ''")
    names = cut_lineage(names.join(m.aliases, "source_key", "left_anti"), "unknown_names")
    out = spelling.suggest_players(names, m.aliases).select(
        "name", "position", "in_box", "in_pbp", "compared_key", "player_key", "matched_key", "similarity")
    if out_dir:
        sinks.write_csv(out, f"{out_dir}/suggested_aliases", order=("name", "position"))
    return out


# ===== landing ===================================================================================
def _land(rows: DataFrame, out_dir: str | None, report_dir: str | None) -> None:
    """Write the pulls that pass the feed policy; report the ones that fail."""
    if out_dir:
        sinks.write_pulls(rows.where("policy_ok").drop("policy_ok"), out_dir)
    if report_dir:
        failing = (rows.where(~F.col("policy_ok")).groupBy(*PULL)
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        sinks.write_json(failing, report_dir)


def _with_policy(spark: SparkSession, root: str, feed: str, table: str) -> DataFrame:
    columns, min_rows = landing.FEED_POLICY[feed]
    return landing.with_pull_policy(feeds.read_table(spark, root, table), min_rows, columns)


def land_box_scores(spark: SparkSession, root: str, out_dir: str | None = None,
                    report_dir: str | None = None) -> DataFrame:
    """Every box-score pull, typed, with the per-pull policy flag; with ``out_dir`` the
    passing pulls are written partitioned by season and season type."""
    rows = _with_policy(spark, root, "box", "box_scores")
    _land(rows, out_dir, report_dir)
    return rows.select(*PULL, "player_id", "player_name", "team_abbreviation", "gp",
                       "minutes", "policy_ok")


def land_passing_totals(spark: SparkSession, root: str, out_dir: str | None = None,
                        report_dir: str | None = None) -> DataFrame:
    """Every passing-tracking pull with the per-pull policy flag (150 distinct rows)."""
    rows = _with_policy(spark, root, "passing", "passing_totals")
    _land(rows, out_dir, report_dir)
    return rows.select(*PULL, "player_id", "ast", "ast_adj", "secondary_ast", "potential_ast",
                       "ast_pts_created", "policy_ok")


def land_play_types(spark: SparkSession, root: str, out_dir: str | None = None,
                    report_dir: str | None = None) -> DataFrame:
    """Every play-type pull (all labels, the eleven play types stacked) with the per-pull
    policy flag (500 distinct rows)."""
    rows = _with_policy(spark, root, "play_types", "playtype_rows")
    _land(rows, out_dir, report_dir)
    return rows.select(*PULL, "player_id", "team_abbreviation", "play_type", "gp", "poss",
                       "pts", "fgm", "fga", "tov_poss_pct", "score_poss_pct", "percentile",
                       "policy_ok")


def _pbp_pull_policy(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*PULL).agg(
        ((F.count_if(F.col("quarantine_reason").isNotNull()) == 0)
         & (F.sum(F.size("entries")) >= 150)).alias("policy_ok"))


def land_pbp_totals(spark: SparkSession, root: str, out_dir: str | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Play-by-play entries of every readable page; unreadable or empty pages go to
    quarantine (written to ``quarantine_dir`` with their reason)."""
    pages = pbp.parse_pages(feeds.read_table(spark, root, "pbp_payloads"))
    entries = pbp.flatten_entries(pages)
    out = entries.join(F.broadcast(_pbp_pull_policy(pages)), on=PULL)
    if out_dir:
        sinks.write_pulls(out, out_dir)
    if quarantine_dir:
        sinks.write_json(pbp.quarantined_pages(pages), quarantine_dir)
    return out.select("payload_id", *PULL, "entity_id", "name", "games_played", "minutes",
                      "off_poss", "turnovers", "bad_pass_turnovers", "bad_pass_oob_turnovers",
                      "policy_ok")


def extract_league_averages(spark: SparkSession, root: str, report_dir: str | None = None
                            ) -> DataFrame:
    """Season parameters from the stored league-average pages; with ``report_dir`` the
    values and each failing page's reason are written as a JSON report."""
    pages = feeds.read_table(spark, root, "league_pages")
    out = league_pages.league_averages(pages)
    if report_dir:
        errors = league_pages.page_values(league_pages.latest_pages(pages)).where(
            F.col("error").isNotNull()).select(*SK, "page_id", "page_kind", "error")
        sinks.write_season_report(out, errors, report_dir, "league_averages")
    return out


def land_shot_tracking(spark: SparkSession, root: str, report_dir: str | None = None
                       ) -> DataFrame:
    out = shots.tracking_totals(feeds.read_table(spark, root, "shot_tracking"))
    if report_dir:
        sinks.write_season_report(out, None, report_dir, "tracking_shots")
        # A failed sanity check warns; it does not stop the run. One row per season.
        failed = out.where(~(F.col("check_cs_pu") & F.col("check_cs_drib0"))).select(*SK)
        seasons = [tuple(r) for r in failed.collect()]
        if seasons:
            warnings.warn(f"shot-tracking sanity checks failed for {seasons}")
    return out


# ===== staging ===================================================================================
def stage_players(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).stage


def carry_forward(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).carry_forward


def carry_forward_report(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Per season and source: missing, carried and not-found player ids (sorted lists).
    With ``out_dir`` the report is written as JSON per season, with the box-score names
    of the players missing passing data."""
    m = _model(spark, root)
    cf = m.carry_forward
    lists = cf.groupBy(*SK, "source").agg(
        F.sort_array(F.collect_list("player_id")).alias("missing_ids"),
        F.sort_array(F.collect_list(F.when(F.col("carried"), F.col("player_id")))).alias(
            "carried_ids"),
        F.sort_array(F.collect_list(F.when(~F.col("carried"), F.col("player_id")))).alias(
            "not_found_ids"))
    grid = m.stage.select(*SK).distinct().select(
        *SK, F.explode(F.array(*[F.lit(s) for s in staging.SOURCES])).alias("source"))
    empty = F.array().cast("array<bigint>")
    out = grid.join(lists, on=[*SK, "source"], how="left")
    out = out.select(*SK, "source", *[F.coalesce(c, empty).alias(c) for c in
                                      ["missing_ids", "carried_ids", "not_found_ids"]])
    out = out.select(*SK, "source", F.size("missing_ids").cast("bigint").alias("missing_count"),
                     F.size("carried_ids").cast("bigint").alias("carried_count"),
                     F.size("not_found_ids").cast("bigint").alias("not_found_count"),
                     "missing_ids", "carried_ids", "not_found_ids")
    if out_dir:
        names = (cf.where(F.col("source") == "passing").join(m.stage, on=PK)
                 .groupBy(*SK).agg(F.sort_array(F.collect_list("player_name")).alias(
                     "missing_passing_names")))
        report = (out.groupBy(*SK).agg(F.collect_list(F.struct(
            "source", "missing_count", "carried_count", "not_found_count", "missing_ids",
            "carried_ids", "not_found_ids")).alias("sources"))
            .join(names, on=SK, how="left"))
        report.write.partitionBy(*SK).json(sinks.new_version(out_dir))
    return out


def validate_stage(spark: SparkSession, root: str, report_dir: str | None = None
                   ) -> DataFrame:
    """Checks of each season's staging snapshot (labels, ids, row count, source coverage,
    blank names); with ``report_dir`` the report is written as JSON."""
    out = staging_validation(_model(spark, root))
    if report_dir:
        sinks.write_json(out, report_dir)
    return out


def staging_validation(m: SeasonModel, min_rows: int = 200, max_rows: int = 900,
                       missing_max: float = 0.9, blank_max: float = 0.05) -> DataFrame:
    """Checks of each season's staging snapshot; a failing check blocks publication."""
    stage = m.stage
    cf = m.carry_forward
    not_found = cf.where(~F.col("carried")).groupBy(*SK).agg(*[
        F.count_if(F.col("source") == s).alias(f"nf_{s}") for s in staging.SOURCES])
    dup_ids = (m.box_latest.groupBy(*PK).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).groupBy(*SK).agg(F.count(F.lit(1)).alias("dup_ids")))
    has_pull = {
        "passing": m.passing_latest_ts,
        "play_types": m.play_types_latest_ts,
        "pbp": m.pbp_latest_ts,
    }
    per = stage.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_blank("season") | is_blank("season_type")).alias("bad_labels"),
        F.count_if(is_blank("player_name")).alias("blank_names"))
    per = per.join(not_found, on=SK, how="left").join(dup_ids, on=SK, how="left")
    for s, latest in has_pull.items():
        per = per.join(F.broadcast(latest.select(*SK, F.lit(True).alias(f"pull_{s}"))),
                       on=SK, how="left")
    n = F.col("n")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    checks = [
        ("season_labels", n, z("bad_labels"), z("bad_labels") == 0),
        ("player_ids", n, z("dup_ids"), z("dup_ids") == 0),
        ("row_count", F.lit(1), F.when((n >= min_rows) & (n <= max_rows), 0).otherwise(1),
         (n >= min_rows) & (n <= max_rows)),
    ]
    for s in staging.SOURCES:
        checks.append((f"{s}_missing", n, z(f"nf_{s}"),
                       F.coalesce(F.col(f"pull_{s}"), F.lit(False))
                       & (z(f"nf_{s}") <= missing_max * n)))
    checks.append(("blank_names", n, z("blank_names"), z("blank_names") <= blank_max * n))
    return per.select(*SK, F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), checked.cast("bigint").alias("n_checked"),
                 failed.cast("bigint").alias("n_failed"), ok.alias("ok"))
        for name, checked, failed, ok in checks])))


def _has_player_keys() -> F.Column:
    """Whether one entry of the page has both an id and a name key (their values may be null)."""
    entries = F.from_json("payload", "struct<multi_row_table_data: array<map<string, string>>>")["multi_row_table_data"]
    return F.exists(entries, lambda e: F.map_contains_key(e, "EntityId") & F.map_contains_key(e, "Name"))


def check_feed_policy(spark: SparkSession, root: str) -> DataFrame:
    """Every pull of the four player feeds against its policy (required columns and a
    minimum of distinct rows), plus a failing row per expected season with no pull."""
    seasons = season_dimension(spark, root)
    parts = []
    for feed, table in [("box", "box_scores"), ("passing", "passing_totals"),
                        ("play_types", "playtype_rows")]:
        df = feeds.read_table(spark, root, table)
        parts.append(landing.pull_policy(feed, df.dropDuplicates(), landing.has_columns(landing.FEED_POLICY[feed][0]), seasons))
    pages = pbp.parse_pages(feeds.read_table(spark, root, "pbp_payloads"))
    sized = pages.select(*PULL, F.coalesce(F.size("entries"), F.lit(0)).alias("size"),
                         F.coalesce(_has_player_keys(), F.lit(False)).alias("_keys"))
    parts.append(landing.pull_policy("pbp", sized, F.bool_or("_keys"), seasons, count=F.sum(F.greatest("size", F.lit(0)))))
    return reduce(DataFrame.unionByName, parts)


def reconcile_feeds(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Season totals of the latest box-score pull against those of the passing and play-by-play feeds.

    With ``report_dir`` the share of agreeing players per season, feed and quantity is written as JSON."""
    m = _model(spark, root)
    passing = m.passing_latest.groupBy(*PK).agg(*[F.max(c).alias(c) for c in ("gp", "minutes", "ast")])
    pbp_totals = m.pbp_resolved_latest.where(F.col("player_id").isNotNull()).groupBy(*PK).agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("games_played", "minutes", "assists", "points", "turnovers")])
    out = landing.reconcile_feeds(staging.counted_box_rows(m.box_latest), {"passing": passing, "pbp": pbp_totals})
    if report_dir:
        sinks.write_json(out.groupBy(*SK, "feed", "quantity").agg(F.avg(F.col("agrees").cast("double")).alias("share")), report_dir)
    return out


def consolidate_stints(spark: SparkSession, root: str) -> DataFrame:
    """Traded players' stints merged into one row per player and play type (latest pull)."""
    m = _model(spark, root)
    out = m.play_types_latest_consolidated
    return out.select(*PK, "play_type", "gp", "poss", "pts", "fgm", "fga", "ppp",
                      "tov_poss_pct", "score_poss_pct", "percentile", "n_stints")


def pivot_play_types(spark: SparkSession, root: str) -> DataFrame:
    return staging.pivot_play_types(consolidate_stints(spark, root))


def unpivot_play_types(spark: SparkSession, root: str) -> DataFrame:
    return staging.unpivot_play_types(pivot_play_types(spark, root))


def dataset_manifest(spark: SparkSession, root: str, prior: DataFrame | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Latest landed pull per feed and season: time, rows and status. Entries of a
    ``prior`` manifest for seasons this run does not cover are kept."""
    m = _model(spark, root)
    policy = check_feed_policy(spark, root)
    latest_policy = (policy.where(F.col("fetched_at").isNotNull())
                     .join(policy.groupBy("feed", *SK).agg(F.max("fetched_at").alias("_l")),
                           on=["feed", *SK])
                     .where(F.col("fetched_at") == F.col("_l"))
                     .select("feed", *SK, F.col("fetched_at").alias("latest_fetched_at"),
                             "n_rows", F.when(F.col("ok"), "ok").otherwise("failed").alias(
                                 "status")))
    shot_rows = feeds.latest_pull(m.shots).dropDuplicates()
    tracking = (shot_rows.groupBy(*SK).agg(F.max("fetched_at").alias("latest_fetched_at"),
                                           F.count(F.lit(1)).alias("n_rows"))
                .join(m.tracking, on=SK)
                .select(F.lit("tracking").alias("feed"), *SK, "latest_fetched_at",
                        F.col("n_rows").cast("bigint"),
                        F.when(F.col("check_cs_pu") & F.col("check_cs_drib0"), "ok")
                        .otherwise("failed").alias("status")))
    page_rows = feeds.latest_pull(m.pages)
    averages = (page_rows.groupBy(*SK).agg(F.max("fetched_at").alias("latest_fetched_at"),
                                           F.count(F.lit(1)).alias("n_rows"))
                .join(m.league_averages.select(*SK, "ok"), on=SK, how="left")
                .select(F.lit("league_averages").alias("feed"), *SK, "latest_fetched_at",
                        F.col("n_rows").cast("bigint"),
                        F.when(F.coalesce("ok", F.lit(False)), "ok").otherwise("failed")
                        .alias("status")))
    out = latest_policy.unionByName(tracking).unionByName(averages)
    if prior is not None:
        kept = prior.join(out.select("feed", *SK), on=["feed", *SK], how="left_anti")
        out = out.unionByName(kept.select(*out.columns))
    if out_path:
        sinks.write_json(out, out_path)
    return out


def build_stage_season(spark: SparkSession, root: str, out_dir: str | None = None
                       ) -> DataFrame:
    """The staging snapshot of every season; with ``out_dir`` the valid ones are written."""
    out = stage_snapshot(_model(spark, root))
    if out_dir:
        sinks.write_snapshot(out.where("season_ok"), out_dir)
    return out


def stage_snapshot(m: SeasonModel, checks: DataFrame | None = None) -> DataFrame:
    """The validated staging snapshot: one row per stage player with box, passing and
    play-by-play values, carry-forward flags, play types used and the season's league
    parameters. Seasons failing validation (``checks``, by default with its usual limits) are marked."""
    checks = staging_validation(m) if checks is None else checks
    season_ok = checks.groupBy(*SK).agg(F.bool_and("ok").alias("season_ok"))
    n_types = m.play_types_staged.groupBy(*PK).agg(
        F.count(F.lit(1)).alias("n_play_types"),
        F.sum("poss").alias("play_type_poss"))
    carried = m.carried["play_types"].where("carried").select(
        *PK, F.lit(True).alias("play_types_carried_forward"))
    out = (m.base.join(n_types, on=PK, how="left").join(carried, on=PK, how="left")
           .join(F.broadcast(m.league_averages.select(*SK, "h", "k")), on=SK, how="left")
           .join(F.broadcast(season_ok), on=SK, how="left"))
    return out.select(
        *PK, "player_name", "team_abbreviation", "gp", "minutes", "in_box", "in_passing",
        "in_play_types", "in_pbp", "ast", "ast_adj", "secondary_ast", "potential_ast",
        "ast_pts_created", "turnovers", "off_poss", "bad_pass_turnovers",
        "bad_pass_oob_turnovers",
        F.coalesce("passing_carried_forward", F.lit(False)).alias("passing_carried_forward"),
        F.coalesce("pbp_carried_forward", F.lit(False)).alias("pbp_carried_forward"),
        F.coalesce("play_types_carried_forward", F.lit(False)).alias("play_types_carried_forward"),
        F.coalesce("n_play_types", F.lit(0)).cast("bigint").alias("n_play_types"),
        "play_type_poss", "h", "k", F.coalesce("season_ok", F.lit(False)).alias("season_ok"))


def stage_wide_export(spark: SparkSession, root: str, out_dir: str | None = None
                      ) -> DataFrame:
    """The staging snapshot in wide form, source-prefixed, as exported for spreadsheets."""
    m = _model(spark, root)
    wide = staging.wide_stage(
        m.stage, m.box_records.drop("player_name"), m.passing_staged, m.pbp_staged,
        staging.pivot_play_types(m.play_types_staged), m.league_averages)
    if out_dir:
        sinks.write_snapshot(wide, out_dir)
    return wide


# ===== value model ===============================================================================
def assist_point_share(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).assist_share


def league_shot_inputs(spark: SparkSession, root: str) -> DataFrame:
    return shots.league_shot_inputs(_model(spark, root).shot_inputs_wide)


def transition_shot_mix(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return shots.transition_shot_mix(m.shot_inputs_wide, m.tracking)


def reconcile_shot_classes(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return shots.reconcile_shot_classes(m.shot_inputs_wide, m.tracking)


def scoring_turnover_share(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).base.select(*PK, "turnovers", "off_poss", "bad_pass_tovs",
                                           "scoring_tov_share")


def scoring_plays(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).plays.select(
        *PK, "slug", "poss", "pts", "tov_total", "scoring_tovs", "scoring_plays", "tr_pm_tovs")


def transition_league_rates(spark: SparkSession, root: str) -> DataFrame:
    return (_model(spark, root).league.where(F.col("n_transition") > 0)
            .select(*SK, "tr_ppp", "tr_tov", "tr_freq", "ratio"))


def playmaking_volume(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).split.select(*PK, "ft", "x", "t", "hc_pm_tovs", "pass_tovs",
                                            "p")


def estimate_playmaking_split(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).split.select(*PK, "obs", "hcs", "trs",
                                            F.col("hc_share").alias("h"), "hc_c", "tr_c",
                                            "hc_f", "tr_f")


def league_passing_rates(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).league.select(*SK, "l", "r", "h_tov")


def play_type_baselines(spark: SparkSession, root: str) -> DataFrame:
    lg = _model(spark, root).league
    long = lg.select(*SK, F.inline(F.array(*[
        F.struct(F.lit(s).alias("slug"), F.col(f"base_{s}").alias("base"),
                 F.col(f"n_{s}").alias("n")) for s in HALF_COURT_SLUGS])))
    return long.where(F.col("n") > 0).select(*SK, "slug", "base")


def _per_slug(values: DataFrame, slugs: list[str], fields: dict[str, str]) -> DataFrame:
    long = values.select(*PK, F.inline(F.array(*[
        F.struct(F.lit(s).alias("slug"), F.col(f"{s}_has").alias("_has"),
                 *[F.col(src.format(s=s)).alias(name) for name, src in fields.items()])
        for s in slugs])))
    return long.where("_has").drop("_has")


def scoring_value(spark: SparkSession, root: str) -> DataFrame:
    values = _model(spark, root).values
    return _per_slug(values, HALF_COURT_SLUGS, {"pab": "{s}_pab"})


def allocate_playmaking(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).values.select(*PK, "d", "hc_pts", "tr_pts", "padded", "hc_pab")


def transition_value(spark: SparkSession, root: str) -> DataFrame:
    return (_model(spark, root).values.where("transition_has")
            .select(*PK, F.col("tr_plays").alias("plays"), "q", "b", "sc_pc", "pm_pc",
                    F.col("tr_pc").alias("pc")))


def floor_raising(spark: SparkSession, root: str) -> DataFrame:
    return (_model(spark, root).values.where("has_on_ball")
            .select(*PK, "onball_plays", "floor_g", "floor_36", "floor_75"))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    values = _model(spark, root).values
    long = values.select(*PK, F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"{c}_has").alias("_has"),
                 F.col(f"{c}_pts").cast("bigint").alias("pts"),
                 F.col(f"{c}_plays").alias("plays"), F.col(f"{c}_tovs").alias("tovs"),
                 F.col(f"{c}_pab").alias("pab")) for c in CATEGORY_SLUGS])))
    return long.where("_has").drop("_has")


PRESENCE_COLUMNS = ["has_all", "has_any", "has_iso", "has_pnrbh", "has_post_up", "has_misc",
                    "has_on_ball", "has_passing", "has_roll_and_pop", "has_handoff",
                    "has_partner", "has_spot_up", "has_off_screen", "has_space",
                    "has_open_rim", "has_putbacks", "has_crash", "has_transition"]


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).values.select(*PK, *PRESENCE_COLUMNS)


def role_rollups(spark: SparkSession, root: str) -> DataFrame:
    v = _model(spark, root).values
    return v.select(*PK, *[F.col(f"g_{g}_plays").alias(f"{g}_plays") for g in
                           ["on_ball", "off_ball", "half_court", "transition", "total",
                            "scoring", "playmaking"]],
                    F.col("g_total_prf").alias("total_prf"), F.col("g_total_pc").alias("total_pc"),
                    F.col("g_scoring_pc").alias("scoring_pc"),
                    F.col("g_playmaking_pc").alias("playmaking_pc"))


def offball_spacing_leaders(spark: SparkSession, root: str, top: int = 25) -> DataFrame:
    """The 25 players per season with the most off-ball spacing scoring plays per game.

    The per-season ranking is a row number limited to ``top``; Spark plans it as a
    group limit that keeps only the top rows of each partition before the shuffle.
    """
    m = _model(spark, root)
    v = m.values.where(F.col("space_has") & (F.col("gp") > 0))
    v = v.select(*PK, (F.col("space_plays") / F.col("gp")).alias("space_plays_per_game"))
    w = Window.partitionBy(*SK).orderBy(F.desc("space_plays_per_game"), F.asc("player_id"))
    ranked = v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(*SK, F.col("rank").cast("int"), "player_id", "space_plays_per_game")


def usage_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).values.select(
        *PK, "total_usage", "on_ball_usage", "off_ball_usage", "transition_usage",
        "on_ball_share", "on_ball_playmaking_ratio", "pct_playmaking")


def rate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each group's totals per game, per 36 minutes and per 75 possessions, gated."""
    v = _model(spark, root).values
    return v.select(*PK, F.inline(F.array(*[
        F.struct(F.lit(GROUP_LABEL[g]).alias("role_group"), F.lit(u).alias("unit"),
                 model.rate(g, "prf", u).alias("prf"), model.rate(g, "plays", u).alias("plays"),
                 model.rate(g, "pc", u).alias("pc"),
                 F.when(F.col(model.GATES[g]) & (model.rate(g, "plays", u) > 0),
                        100.0 * model.rate(g, "pc", u) / model.rate(g, "plays", u)).alias("rortg"))
        for g in ROLE_GROUPS for u in UNITS])))


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """The 151-column league table for every season (``player_id`` kept last)."""
    return _model(spark, root).league_table


# ===== serving views over the published league table =============================================
def _lt(spark: SparkSession, root: str) -> DataFrame:
    from playvalue.plans.published import published_league_table
    return published_league_table(spark, root)


def legacy_view(spark: SparkSession, root: str) -> DataFrame:
    return views.legacy_view(_lt(spark, root))


def season_summary(spark: SparkSession, root: str, season: str | None = None,
                   season_type: str = "Regular Season", unit: str = "g") -> DataFrame:
    return views.season_summary(_lt(spark, root), season, season_type, unit)


def team_roster(spark: SparkSession, root: str, team: str = "All", season: str | None = None,
                season_type: str = "Regular Season", unit: str = "g") -> DataFrame:
    return views.team_roster(_lt(spark, root), team, season, season_type, unit)


def category_leaderboard(spark: SparkSession, root: str, category: str = "Total") -> DataFrame:
    return views.category_leaderboard(_lt(spark, root), category)


def paginate_leaderboard(spark: SparkSession, root: str, category: str = "Total",
                         page: int = 1, size: int = 25) -> DataFrame:
    return views.paginate(_lt(spark, root), category, page, size)


def custom_table(spark: SparkSession, root: str, columns: list[str] | None = None,
                 criteria=None, order=None) -> DataFrame:
    """A user-built table. By default: on-ball creators -- players with at least 5
    on-ball plays per game OR an on-ball share above 30 -- ranked by adjusted total PC/g."""
    columns = columns or ["Total PC/g (floor raising adj.)", "On-ball Plays/g",
                          "On-ball share", "Total rORTG"]
    if criteria is None:
        criteria = (views.L("On-ball Plays/g") >= 5) | (views.L("On-ball share") > 30)
    return views.custom_table(_lt(spark, root), columns, criteria, order)


def team_summary(spark: SparkSession, root: str, team: str | None = None,
                 season: str | None = None, season_type: str = "Regular Season",
                 measure: str = "PC/g") -> DataFrame:
    return views.team_summary(_lt(spark, root), team, season, season_type, measure)


def player_career(spark: SparkSession, root: str, player_id: int | None = None) -> DataFrame:
    return views.player_career(_lt(spark, root), player_id)


def player_role_profile(spark: SparkSession, root: str, player_id: int | None = None,
                        season: str | None = None, season_type: str = "Regular Season"
                        ) -> DataFrame:
    return views.player_role_profile(_lt(spark, root), player_id, season, season_type)


def scatter_dataset(spark: SparkSession, root: str, x: str = "Total Plays/g",
                    y: str = "Total rORTG", size: str = "Total PRF/g", season: str = "All"
                    ) -> DataFrame:
    return views.scatter_dataset(_lt(spark, root), x, y, size, season)


def metric_ranges(spark: SparkSession, root: str, profile: str = "season") -> DataFrame:
    return views.metric_ranges(_lt(spark, root), profile)


def heat_scores(spark: SparkSession, root: str) -> DataFrame:
    return views.heat_scores(_lt(spark, root))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return views.facet_values(_lt(spark, root))


def best_seasons(spark: SparkSession, root: str) -> DataFrame:
    return views.best_seasons(_lt(spark, root))


def all_time_peaks(spark: SparkSession, root: str) -> DataFrame:
    return views.all_time_peaks(views.best_seasons(_lt(spark, root)))


def search_players(spark: SparkSession, root: str, text: str = "jr") -> DataFrame:
    return views.search_rows(_lt(spark, root), text)


def export_league_csv(spark: SparkSession, root: str, out_dir: str | None = None
                      ) -> DataFrame:
    """One CSV per season with the contract header; returns rows and columns per file."""
    from playvalue.session import work_dir
    import uuid
    lt = _lt(spark, root)
    out_dir = out_dir or work_dir(spark, "exports", f"league_csv-{uuid.uuid4().hex}")
    sinks.export_season_csv(lt, out_dir)
    return (lt.where(~is_blank(views.L("Player")))
            .groupBy(views.L("Year").alias("season"), views.L("Season type").alias("season_type"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .withColumn("n_columns", F.lit(len(CONTRACT_LABELS)).cast("bigint")))


# ===== master and checks =========================================================================
_MASTERS: dict[tuple, tuple[DataFrame, DataFrame]] = {}


def _master(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The master of the published league table, built once per session and input
    version (its renamed rows are a written table), as the audit and coverage jobs read
    the same master the export writes."""
    from playvalue.plans.published import inputs_fingerprint
    key = (spark.sparkContext.applicationId, root, inputs_fingerprint(spark, root))
    if key not in _MASTERS:
        _MASTERS[key] = master_ops.build_master(_lt(spark, root), _model(spark, root).aliases)
    return _MASTERS[key]


def build_master(spark: SparkSession, root: str, out_dir: str | None = None,
                 full: bool = False) -> DataFrame:
    """All seasons under canonical names, later seasons winning repeated keys. With
    ``out_dir`` the master (all columns) is written as one CSV, plus the names without an
    alias and the season tables rejected for repeated keys."""
    m = _model(spark, root)
    master, rejected = _master(spark, root)
    if out_dir:
        sinks.write_csv(sinks.csv_ready(master.drop("player_id", "source_season")),
                        f"{out_dir}/master")
        sinks.write_csv(rejected, f"{out_dir}/rejected_seasons")
        sinks.write_csv(identity.unmapped_names(_lt(spark, root).select(
            views.L("Year").alias("season"), views.L("Season type").alias("season_type"),
            views.L("Player").alias("Player")), "Player", m.aliases, SK), f"{out_dir}/unmapped")
    if full:
        return master
    return master.select("Player", "Year", views.L("Season type").alias("season_type"), "Tm",
                         "player_id", "source_season").orderBy(
        "Year", "season_type", "Player", "Tm")


def master_coverage(spark: SparkSession, root: str) -> DataFrame:
    lt = _lt(spark, root)
    master = build_master(spark, root)
    seasons = season_dimension(spark, root).select(*SK)
    season_rows = (lt.where(~is_blank(views.L("Player")))
                   .groupBy(views.L("Year").alias("season"),
                            views.L("Season type").alias("season_type"))
                   .agg(F.count(F.lit(1)).alias("season_rows")))
    master_rows = master.groupBy(F.col("source_season").alias("season"), "season_type").agg(
        F.count(F.lit(1)).alias("master_rows"))
    out = seasons.join(season_rows, on=SK, how="left").join(master_rows, on=SK, how="left")
    out = out.select(*SK, F.coalesce("season_rows", F.lit(0)).cast("bigint").alias("season_rows"),
                     F.coalesce("master_rows", F.lit(0)).cast("bigint").alias("master_rows"))
    return out.withColumns({"present": F.col("master_rows") > 0}).withColumn(
        "ok", F.col("present") & (F.col("master_rows") == F.col("season_rows")))


def check_structure(spark: SparkSession, root: str) -> DataFrame:
    """Check each season's published table as it is stored."""
    from playvalue.plans.published import league_table_folder, stored_seasons
    return quality.check_structure(*stored_seasons(spark, league_table_folder(spark, root)))


def check_identities(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen gated identities on the published table, plus the transition
    checksum on the model rows."""
    lt_checks = quality.check_identities(_lt(spark, root))
    return lt_checks.unionByName(quality.transition_checksum(_model(spark, root).values))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    v = _model(spark, root).values
    totals = v.select(F.col("player_id").alias("_pid"), F.col("season").alias("_season"),
                      F.col("season_type").alias("_season_type"),
                      F.col("g_on_ball_prf").alias("t_on_ball_prf"),
                      F.col("g_on_ball_plays").alias("t_on_ball_plays"),
                      F.col("tr_prf").alias("t_transition_prf"),
                      F.col("tr_plays").alias("t_transition_plays"))
    return quality.reconcile_totals(_lt(spark, root), totals)


def check_rates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rates(_lt(spark, root))


def check_gating(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_gating(_lt(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(_lt(spark, root), _model(spark, root).league)


def compare_to_golden(spark: SparkSession, root: str, tolerance: float = 0.5, top: int = 15) -> DataFrame:
    """Off-ball plays and points created per game against hand-kept spreadsheets of earlier
    seasons, matched by player name; the ``top`` largest gaps with the run's counts."""
    covered = _model(spark, root).play_types_staged.groupBy(*PK).agg(F.max("gp").alias("play_type_games"))
    return quality_golden.compare(_lt(spark, root), covered, feeds.read_table(spark, root, "golden_exports"), tolerance, top)


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten players of the same season with the most similar mix of roles, for every qualified player-season."""
    return similar.nearest_mixes(similar.role_mixes(_lt(spark, root)))


def team_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each team's points responsible for, plays and points created by role and season."""
    return views.team_season_totals(_lt(spark, root))


def end_to_end_audit(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """The daily production gate: every check over all seasons in one table; with
    ``fail=True`` any failing check raises."""
    parts = {
        "structure": check_structure(spark, root),
        "identities": check_identities(spark, root),
        "rates": check_rates(spark, root),
        "gating": check_gating(spark, root),
        "ranges": check_ranges(spark, root),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("section", F.lit(name))
                                          for name, df in parts.items()])
    cov = master_coverage(spark, root).select(
        *SK, F.lit("master coverage").alias("check_name"), F.lit(1).cast("bigint").alias("n_checked"),
        F.when(F.col("ok"), 0).otherwise(1).cast("bigint").alias("n_failed"),
        F.lit(0.0).alias("max_error"), "ok", F.lit("master").alias("section"))
    out = rows.unionByName(cov)
    if fail:
        bad = out.where(~F.col("ok")).limit(20).collect()
        if bad:
            raise RuntimeError(f"audit failed: {[tuple(r) for r in bad]}")
    return out


def historical_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every season rebuilt in one run (season is a column, not a loop), with a status
    summary: staging rows, validation result, league-table rows and the season's status."""
    m = _model(spark, root)
    checks = staging_validation(m)
    per_check = checks.groupBy(*SK).agg(
        F.bool_and("ok").alias("validation_ok"),
        F.sort_array(F.collect_list(F.when(~F.col("ok"), F.col("check_name")))).alias(
            "failed_checks"))
    stage_rows = m.stage.groupBy(*SK).agg(F.count(F.lit(1)).cast("bigint").alias("stage_rows"))
    lt_rows = m.league_table.groupBy(views.L("Year").alias("season"),
                                     views.L("Season type").alias("season_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("league_rows"))
    out = (stage_rows.join(per_check, on=SK, how="left").join(lt_rows, on=SK, how="left")
           .join(F.broadcast(m.league_averages.select(*SK, F.col("ok").alias("params_ok"))),
                 on=SK, how="left"))
    status = (F.when(~F.coalesce("validation_ok", F.lit(False)), "failed validation")
              .when(~F.coalesce("params_ok", F.lit(False)), "missing league averages")
              .otherwise("ok"))
    return out.select(*SK, "stage_rows", F.coalesce("league_rows", F.lit(0)).cast("bigint")
                      .alias("league_rows"), F.coalesce("validation_ok", F.lit(False))
                      .alias("validation_ok"), "failed_checks",
                      F.coalesce("params_ok", F.lit(False)).alias("params_ok"),
                      status.alias("status"))
