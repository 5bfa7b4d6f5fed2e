"""Typed readers for the seven landed tables and the pull-selection helpers.

Every feed row carries its pull keys (season, season_type, fetched_at). A *pull* is the
rows of one (season, season_type, fetched_at); most jobs use each season's latest pull.
Tables are read with explicit schemas: a column that a landed file lacks is null in its rows, which
the feed policy reports, and only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playvalue.constants import SK

_PULL_DDL = "season STRING, season_type STRING, fetched_at TIMESTAMP"

SCHEMAS = {
    "box_scores": (
        "player_id BIGINT, player_name STRING, nickname STRING, team_id BIGINT, "
        "team_abbreviation STRING, " + _PULL_DDL + ", age DOUBLE, gp BIGINT, w BIGINT, "
        "l BIGINT, w_pct DOUBLE, minutes DOUBLE, fgm BIGINT, fga BIGINT, fg_pct DOUBLE, "
        "fg3m BIGINT, fg3a BIGINT, fg3_pct DOUBLE, ftm BIGINT, fta BIGINT, ft_pct DOUBLE, "
        "oreb BIGINT, dreb BIGINT, reb BIGINT, ast BIGINT, tov BIGINT, stl BIGINT, "
        "blk BIGINT, pf BIGINT, pts BIGINT, plus_minus DOUBLE"),
    "passing_totals": (
        "player_id BIGINT, player_name STRING, team_id BIGINT, team_abbreviation STRING, "
        + _PULL_DDL + ", gp BIGINT, minutes DOUBLE, passes_made BIGINT, "
        "passes_received BIGINT, ast BIGINT, ft_ast BIGINT, secondary_ast BIGINT, "
        "potential_ast BIGINT, ast_pts_created BIGINT, ast_adj BIGINT, "
        "ast_to_pass_pct DOUBLE"),
    "playtype_rows": (
        "player_id BIGINT, player_name STRING, team_id BIGINT, team_abbreviation STRING, "
        + _PULL_DDL + ", play_type STRING, gp BIGINT, poss_pct DOUBLE, ppp DOUBLE, "
        "fg_pct DOUBLE, ft_poss_pct DOUBLE, tov_poss_pct DOUBLE, sf_poss_pct DOUBLE, "
        "plusone_poss_pct DOUBLE, score_poss_pct DOUBLE, efg_pct DOUBLE, poss BIGINT, "
        "pts BIGINT, fgm BIGINT, fga BIGINT, fgmx BIGINT, percentile DOUBLE"),
    "pbp_payloads": (
        "payload_id BIGINT, " + _PULL_DDL + ", page_no INT, payload STRING"),
    "shot_tracking": (
        "player_id BIGINT, " + _PULL_DDL + ", split STRING, category STRING, fgm BIGINT, "
        "fga BIGINT, fg3m BIGINT, fg3a BIGINT"),
    "league_pages": (
        "page_id BIGINT, " + _PULL_DDL + ", page_kind STRING, url STRING, html STRING"),
    "name_sheets": (
        "file_name STRING, row_no BIGINT, bbi_name STRING, pbp_name STRING, "
        "synergy_name STRING, nba_name STRING"),
    "golden_exports": (
        "golden_id BIGINT, season STRING, season_type STRING, player STRING, games BIGINT, "
        "partner_plays_g DOUBLE, partner_pc_g DOUBLE, space_plays_g DOUBLE, space_pc_g DOUBLE, "
        "crash_plays_g DOUBLE, crash_pc_g DOUBLE"),
}

FEED_TABLES = ["box_scores", "passing_totals", "playtype_rows", "pbp_payloads",
               "shot_tracking", "league_pages"]


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def table_path(root: str, table: str) -> str:
    """A pattern for the table's files: ``box_scores.parquet``, a file or a folder of part files,
    and any landed later beside it, such as ``box_scores_2.parquet``."""
    return os.path.join(root, f"{table}*.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table with its explicit schema (columns are pruned on use)."""
    return spark.read.schema(schema_of(table)).parquet(table_path(root, table))


def latest_fetch(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Greatest fetched_at per season key: one row per (season, season_type[, ...])."""
    keys = keys or SK
    return df.groupBy(*keys).agg(F.max("fetched_at").alias("latest_fetched_at"))


def latest_pull(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of each season's latest pull.

    The per-season maximum has one row per season key (a few dozen seasons at most,
    whatever the row count), so it is broadcast and the feed itself is never shuffled.
    """
    keys = keys or SK
    latest = latest_fetch(df, keys)
    return (df.join(F.broadcast(latest), on=keys)
            .where(F.col("fetched_at") == F.col("latest_fetched_at"))
            .drop("latest_fetched_at"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()


def scan_seasons(spark: SparkSession, root: str, table: str,
                 seasons: list[tuple[str, str]] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """A landed table restricted to some (season, season_type) pairs and columns.

    The season filter and the column list reach the Parquet scan (pushed filters and a
    pruned read schema); a required table that is missing is an error.
    """
    df = read_table(spark, root, table)
    if seasons:
        cond = None
        for season, season_type in seasons:
            one = (F.col("season") == season) & (F.col("season_type") == season_type)
            cond = one if cond is None else cond | one
        df = df.where(cond)
    if columns:
        df = df.select(*columns)
    return df


def union_play_types(per_type: dict[str, DataFrame]) -> DataFrame:
    """Stack per-play-type feeds (one DataFrame per feed name) into the long table, each
    row tagged with its play type."""
    from functools import reduce
    tagged = [df.withColumn("play_type", F.lit(name)) for name, df in per_type.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
