"""Names of close spelling, found without comparing all pairs.

A known key is cut into one more piece than the edits a match may have, so at least one piece is left
whole in any match, at a place that those edits can have moved it to. Only keys that share a piece in
such a place have their edits counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One edit for every five characters of the longer key is a similarity of 0.8.
CHARS_PER_EDIT = 5

# A known key of n characters matches keys of up to n * 5 / 4, so at most n / 4 edits.
_PIECES = f"size div {CHARS_PER_EDIT - 1} + 1"


def _with_pieces(rows: DataFrame) -> DataFrame:
    """Each row once for every piece (``piece``, ``start``, ``stop``) of a known key of ``size`` characters."""
    rows = rows.withColumn("pieces", F.expr(_PIECES)).withColumn("piece", F.explode(F.expr("sequence(0, cast(pieces as int) - 1)")))
    return rows.withColumn("start", F.expr("piece * size div pieces")).withColumn("stop", F.expr("(piece + 1) * size div pieces"))


def close_keys(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of ``wanted.compared_key`` and ``known.source_key`` of similarity 0.8 or more.

    Similarity is 1 less the edits (insertions, deletions, replacements) over the longer key's length.
    Keys hold only letters and digits; empty and null ones match nothing.
    """
    held = _with_pieces(known.select("source_key").where("source_key != ''").distinct().withColumn("size", F.length("source_key")))
    held = held.select("source_key", "size", "piece", F.expr("substring(source_key, start + 1, stop - start)").alias("text"))
    asked = wanted.select("compared_key").where("compared_key != ''").distinct().withColumn("own", F.length("compared_key"))
    n = CHARS_PER_EDIT
    asked = _with_pieces(asked.withColumn("size", F.explode(F.expr(f"sequence(own - own div {n}, own * {n} div {n - 1})"))))
    # Edits before a piece move its start, those after it move its distance from the end.
    first = F.expr("greatest(start - piece, start + own - size - (pieces - 1 - piece), 0)")
    last = F.expr("least(start + piece, start + own - size + (pieces - 1 - piece), own - (stop - start))")
    asked = asked.withColumns({"first": first, "last": last}).where("first <= last").withColumn("at", F.explode(F.sequence("first", "last")))
    asked = asked.select("compared_key", "size", "piece", F.expr("substring(compared_key, cast(at as int) + 1, cast(stop - start as int))").alias("text"))
    pairs = asked.join(held, ["size", "piece", "text"]).select("compared_key", "source_key").distinct()
    longer = F.greatest(F.length("compared_key"), F.length("source_key"))
    edits = F.levenshtein("compared_key", "source_key")
    return pairs.where(edits * n <= longer).select("compared_key", "source_key", (1 - edits / longer).alias("similarity"))


def suggest_players(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each row of ``names`` the known players with a spelling close to ``compared_key``, closest first.

    Adds ``position``, ``player_key``, ``matched_key`` (the player's closest spelling) and ``similarity``; a name
    without candidates has one row with these three null.
    """
    best = close_keys(names, aliases).join(aliases.select("source_key", "player_key").distinct(), "source_key").groupBy("compared_key", "player_key").agg(
        F.min(F.struct((-F.col("similarity")).alias("less"), F.col("source_key").alias("matched_key"))).alias("best"))
    order = Window.partitionBy("compared_key").orderBy(F.desc("similarity"), "player_key")  # the players of one spelling
    ranked = best.select("compared_key", "player_key", "best.matched_key", (-F.col("best.less")).alias("similarity")).withColumn(
        "position", F.row_number().over(order))
    return names.join(ranked, "compared_key", "left").withColumn("position", F.coalesce("position", F.lit(1)))
