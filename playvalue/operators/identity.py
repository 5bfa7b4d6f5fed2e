"""Player identities: the alias table built from the yearly name sheets, canonical names,
and the resolution of play-by-play entries to player ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.functions.exprs import is_blank
from playvalue.functions.names import name_lookup, plain_key_lookup

# Provider spellings in the order a sheet row emits them: the master spelling first.
SOURCE_ORDER = [("nba", "nba_name"), ("bbi", "bbi_name"), ("pbp", "pbp_name"),
                ("syn", "synergy_name")]


def clean_names(values: DataFrame, column: str = "raw_name") -> DataFrame:
    """Distinct raw spellings with their repaired, accent-folded name and matching key."""
    return name_lookup(values, column)


def alias_rows(sheets: DataFrame) -> DataFrame:
    """Every (source, spelling) a sheet row emits, before de-duplication.

    Rows whose master spelling is blank are skipped, blank spellings are left out, and
    rows whose spelling has an empty key are dropped. ``ordinal`` keeps the emission order
    (file, line, source position) that decides which alias wins.
    """
    rows = sheets.dropDuplicates(["file_name", "row_no"]).where(~is_blank("nba_name"))
    emitted = rows.select(
        "file_name", "row_no", "nba_name",
        F.explode(F.array(*[
            F.struct(F.lit(src).alias("source"), F.lit(i).alias("source_pos"),
                     F.col(col).alias("spelling"))
            for i, (src, col) in enumerate(SOURCE_ORDER)])).alias("e"))
    emitted = emitted.select("file_name", "row_no", "nba_name", "e.*").where(
        ~is_blank("spelling"))
    spellings = emitted.select(F.col("spelling").alias("v")).unionByName(
        emitted.select(F.col("nba_name").alias("v")))
    lookup = name_lookup(spellings, "v")
    master = lookup.select(F.col("raw_name").alias("nba_name"),
                           F.col("match_key").alias("player_key"),
                           F.col("clean_name").alias("display_name"))
    spelled = lookup.select(F.col("raw_name").alias("spelling"),
                            F.col("clean_name").alias("source_name"),
                            F.col("match_key").alias("source_key"))
    out = emitted.join(master, on="nba_name").join(spelled, on="spelling")
    return out.where(F.col("source_key") != "").select(
        "player_key", "display_name", "source", "source_name", "source_key",
        F.struct("file_name", "row_no", "source_pos").alias("ordinal"))


def build_aliases(sheets: DataFrame) -> DataFrame:
    """One alias per (source, source_key): the first one emitted wins.

    ``min`` over (ordinal, row) is a plain aggregate, so it combines map-side and never
    needs a global sort of the sheets.
    """
    rows = alias_rows(sheets)
    first = rows.groupBy("source", "source_key").agg(
        F.min(F.struct("ordinal", "player_key", "display_name", "source_name")).alias("m"))
    return first.select("m.player_key", "m.display_name", "source", "m.source_name",
                        "source_key", F.col("m.ordinal").alias("ordinal"))


def alias_collisions(sheets: DataFrame) -> DataFrame:
    """Spellings that the sheets assign to two or more canonical players (reported only)."""
    rows = alias_rows(sheets)
    return (rows.groupBy("source", "source_key")
            .agg(F.count_distinct("player_key").alias("n_player_keys"),
                 F.array_sort(F.collect_set("player_key")).alias("player_keys"))
            .where(F.col("n_player_keys") > 1))


def player_dimension(aliases: DataFrame) -> DataFrame:
    return (aliases.select("player_key", "display_name").distinct()
            .orderBy("display_name", "player_key"))


def canonical_by_key(aliases: DataFrame) -> DataFrame:
    """source_key -> display name of the alias emitted last, whatever its source."""
    return aliases.groupBy("source_key").agg(
        F.max(F.struct("ordinal", "display_name")).getField("display_name").alias(
            "canonical_name"))


def canonicalize(df: DataFrame, name_col: str, aliases: DataFrame) -> DataFrame:
    """Adds source_key, canonical_name and matched for the names in ``name_col``."""
    lookup = name_lookup(df, name_col).withColumnRenamed("raw_name", name_col)
    out = df.join(lookup, on=name_col, how="left")
    out = out.join(canonical_by_key(aliases).withColumnRenamed("source_key", "match_key"),
                   on="match_key", how="left")
    return (out.withColumn("matched", F.col("canonical_name").isNotNull())
            .withColumn("canonical_name", F.coalesce("canonical_name", "clean_name"))
            .withColumnRenamed("match_key", "source_key")
            .drop("clean_name"))


def unmapped_names(names: DataFrame, name_col: str, aliases: DataFrame,
                   keys: list[str]) -> DataFrame:
    """Distinct (keys, name, source_key) whose non-empty key has no alias of any source."""
    lookup = name_lookup(names, name_col).withColumnRenamed("raw_name", name_col)
    with_key = names.select(*keys, name_col).where(F.col(name_col).isNotNull()).join(
        lookup, on=name_col).where(F.col("match_key") != "")
    known = aliases.select(F.col("source_key").alias("match_key")).distinct()
    return (with_key.join(known, on="match_key", how="left_anti")
            .select(*keys, name_col, F.col("match_key").alias("source_key")).distinct())


def resolve_pbp_ids(entries: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Give play-by-play entries a player id (``via`` tells how); unresolved ones get NULL.

    An integer ``entity_id`` is used as is. Otherwise the name's plain key (accents
    folded, no encoding repair) is mapped through the play-by-play aliases to a master
    key, and the roster player with that key gives the id; when several share
    it the greatest id wins. The roster is the pull of ``roster`` (box-score rows) that the entry's
    ``roster_at`` names. Both lookups are de-duplicated first, so each entry joins to at most one row.
    """
    trimmed = F.regexp_replace("entity_id", r"^\s+|\s+$", "")
    ent = entries.withColumn(
        "_eid", F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint")))
    name_keys = plain_key_lookup(ent.where(F.col("_eid").isNull()), "name").withColumnRenamed(
        "raw_name", "name")
    pbp_alias = (aliases.where(F.col("source") == "pbp")
                 .select(F.col("source_key").alias("name_key"), "player_key"))
    roster_keys = plain_key_lookup(roster, "player_name").withColumnRenamed(
        "raw_name", "player_name")
    roster_ids = (roster.select("season", "season_type", F.col("fetched_at").alias("roster_at"), "player_id", "player_name")
                  .join(roster_keys, on="player_name")
                  .where(F.col("name_key") != "")
                  .groupBy("season", "season_type", "roster_at", F.col("name_key").alias("roster_key"))
                  .agg(F.max("player_id").alias("_rid")))
    # Most entries have an id; only the others are joined, so no null key gathers rows.
    known = ent.where(F.col("_eid").isNotNull()).withColumn("player_id", F.col("_eid")).withColumn("via", F.lit("entity_id"))
    out = ent.where(F.col("_eid").isNull()).join(name_keys, on="name", how="left").join(pbp_alias, on="name_key", how="left")
    out = out.withColumn("roster_key", F.coalesce("player_key", "name_key"))
    out = out.join(roster_ids, on=["season", "season_type", "roster_at", "roster_key"], how="left")
    out = out.withColumn("player_id", F.col("_rid")).withColumn("via", F.when(F.col("_rid").isNotNull(), F.lit("name")))
    return known.select(*entries.columns, "player_id", "via").union(out.select(*entries.columns, "player_id", "via"))
