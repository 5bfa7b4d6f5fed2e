"""Play-by-play payloads: landed JSON pages flattened into one row per player entry.

Each page holds a JSON object whose ``multi_row_table_data`` array lists players. Parsing
uses a fixed schema with ``from_json``. Only the entries decide: a page whose array cannot be
read, is missing or is empty is quarantined with a reason; a page of any length is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_FIELDS = [
    ("EntityId", "string", "entity_id"),
    ("Name", "string", "name"),
    ("TeamAbbreviation", "string", "team_abbreviation"),
    ("GamesPlayed", "bigint", "games_played"),
    ("Minutes", "double", "minutes"),
    ("OffPoss", "bigint", "off_poss"),
    ("Points", "bigint", "points"),
    ("Assists", "bigint", "assists"),
    ("Turnovers", "bigint", "turnovers"),
    ("BadPassTurnovers", "bigint", "bad_pass_turnovers"),
    ("BadPassOutOfBoundsTurnovers", "bigint", "bad_pass_oob_turnovers"),
    ("LostBallTurnovers", "bigint", "lost_ball_turnovers"),
    ("Travels", "bigint", "travels"),
    ("ShotQualityAvg", "double", "shot_quality_avg"),
]
PAYLOAD_SCHEMA = ("struct<multi_row_table_data: array<struct<"
                  + ", ".join(f"{name}: {kind}" for name, kind, _ in ENTRY_FIELDS) + ">>>")
ENTRY_COLUMNS = [alias for _, _, alias in ENTRY_FIELDS]


def parse_pages(payloads: DataFrame) -> DataFrame:
    """Adds ``entries`` (the parsed array) and ``quarantine_reason`` (NULL when usable)."""
    parsed = payloads.withColumn("_doc", F.from_json("payload", PAYLOAD_SCHEMA)).withColumn(
        "entries", F.col("_doc.multi_row_table_data"))
    reason = (F.when(F.col("entries").isNull(), F.lit("no readable multi_row_table_data array"))
              .when(F.size("entries") == 0, F.lit("empty multi_row_table_data array")))
    return parsed.withColumn("quarantine_reason", reason).drop("_doc")


def flatten_entries(pages: DataFrame) -> DataFrame:
    """One row per player entry of every usable page (output of :func:`parse_pages`)."""
    good = pages.where(F.col("quarantine_reason").isNull())
    exploded = good.select("payload_id", "season", "season_type", "fetched_at", "page_no",
                           F.explode("entries").alias("e"))
    return exploded.select(
        "payload_id", "season", "season_type", "fetched_at", "page_no",
        *[F.col(f"e.{name}").alias(alias) for name, _, alias in ENTRY_FIELDS])


def quarantined_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("quarantine_reason").isNotNull()).select(
        "payload_id", "season", "season_type", "fetched_at", "page_no", "quarantine_reason")


def pbp_entries(payloads: DataFrame) -> DataFrame:
    """Entries of all pages, quarantined pages excluded."""
    return flatten_entries(parse_pages(payloads))
