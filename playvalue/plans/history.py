"""How players' values developed: over the pulls of a season, and from season to season."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playvalue.constants import FLOOR_MIN_POSS, PK, PULL, SK, pc_label
from playvalue.operators import snapshots, staging, views
from playvalue.plans.published import published_league_table
from playvalue.plans.season_model import MomentModel
from playvalue.session import cut_lineage
from playvalue.sources import feeds, sinks

DAY_MICROS = 86_400_000_000


def utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / DAY_MICROS).cast("int"))


def end_of(day: Column) -> Column:
    """The last microsecond of a UTC day."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * DAY_MICROS - 1)


def daily_value_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every player's value and rank on each day of a season that had a box-score pull, and the change since the day before.

    The value of a day comes from what had been fetched by its end. All days of all seasons are computed in one plan.
    """
    days = feeds.read_table(spark, root, "box_scores").select(*SK, utc_day(F.col("fetched_at")).alias("day")).distinct()
    order = Window.partitionBy(*SK).orderBy("day")  # one row a day
    days = cut_lineage(days.withColumn("previous", F.lag("day").over(order)), "days")
    table = MomentModel(spark, root, days.select(*SK, end_of(F.col("day")).alias("upto"))).league_table
    label = views.L("Year")
    values = cut_lineage(table.select(
        snapshots.season_of(label).alias("season"), views.L("Season type").alias("season_type"), utc_day(snapshots.moment_of(label)).alias("day"),
        "player_id", "Player", views.L(pc_label("total", "g", True)).alias("value"), views.L("Possessions").alias("possessions")), "daily_values")
    ranked = views.group_rank(values.where((F.col("possessions") >= FLOOR_MIN_POSS) & F.col("value").isNotNull()).select(*SK, "day", "player_id", "value"),
                              [*SK, "day"], [F.desc("value"), F.asc("player_id")], "value_rank")
    before = values.select(*SK, F.col("day").alias("previous"), "player_id", F.col("value").alias("before"))
    return (values.join(F.broadcast(days), [*SK, "day"])
            .join(ranked.select(*SK, "day", "player_id", "value_rank"), [*SK, "day", "player_id"], "left")
            .join(before, [*SK, "previous", "player_id"], "left")
            .select(*SK, "day", "player_id", "Player", "value", F.col("value_rank").cast("long"), (F.col("value") - F.col("before")).alias("value_change")))


LINE_TOTALS = {"games": "gp", "minutes": "minutes", **{c: c for c in ["pts", "reb", "ast", "tov", "fgm", "fga", "fg3m", "ftm"]}}


def daily_lines(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """What each player did between one box-score pull that lists them and the next, from season-to-date totals.

    ``restated`` marks totals that were taken back. With ``report_dir`` the number of restated rows per pull is written as JSON.
    """
    rows = staging.counted_box_rows(feeds.read_table(spark, root, "box_scores"), [*PK, "fetched_at"])
    before = Window.partitionBy(*PK).orderBy("fetched_at")  # a player's pulls of one season
    since = rows.withColumns({"since": F.lag("fetched_at").over(before), **{f"_{c}": F.lag(c).over(before) for c in LINE_TOTALS.values()}})
    change = {name: F.col(c) - F.col(f"_{c}") for name, c in LINE_TOTALS.items()}
    change["minutes"] = F.round(change["minutes"], 6)
    lines = since.where("since is not null").select(*PK, "fetched_at", "since", *[c.alias(name) for name, c in change.items()])
    fell = reduce(Column.__or__, [F.coalesce(F.col(name) < 0, F.lit(False)) for name in change])
    lines = lines.withColumn("restated", fell)
    if report_dir:
        sinks.write_json(lines.groupBy(*PULL).agg(F.count("*").alias("n_lines"), F.count_if("restated").alias("n_restated")), report_dir)
    return lines


AGED_VALUES = {"On-ball": pc_label("on_ball", "75", True), "Off-ball: Partner": pc_label("partner", "75"), "Off-ball: Space": pc_label("space", "75"),
               "Off-ball: Crash": pc_label("crash", "75"), "Transition": pc_label("transition", "75"), "Total": pc_label("total", "75", True)}


def value_by_age(lt: DataFrame, ages: DataFrame) -> DataFrame:
    """Mean change of value per role and age, from the same players' consecutive regular seasons.

    ``ages`` has ``season``, ``season_type``, ``player_id`` and ``age``. Changes are weighted by the smaller possessions of the pair.
    """
    rows = views.qualified(lt).where(views.L("Season type") == "Regular Season").select(
        "player_id", views.L("Year").alias("season"), views.L("Season type").alias("season_type"), views.L("Possessions").alias("possessions"),
        F.substring(views.L("Year"), 1, 4).try_cast("int").alias("start"),
        F.array(*[F.struct(F.lit(g).alias("role_group"), views.L(c).alias("value")) for g, c in AGED_VALUES.items()]).alias("values"))
    later = rows.select("player_id", (F.col("start") - 1).alias("start"), F.col("possessions").alias("later_possessions"), F.col("values").alias("later"))
    pairs = rows.join(ages, [*SK, "player_id"]).where("age is not null").join(later, ["player_id", "start"]).select(
        F.floor("age").cast("int").alias("age"), F.least("possessions", "later_possessions").alias("weight"),
        F.explode(F.zip_with("values", "later", lambda a, b: F.struct(a["role_group"].alias("role_group"), (b["value"] - a["value"]).alias("change")))).alias("c"))
    means = pairs.where("c.change is not null").groupBy("c.role_group", "age").agg(
        F.count("*").alias("n_pairs"), (F.sum(F.col("c.change") * F.col("weight")) / F.sum("weight")).alias("mean_change"))
    younger = Window.partitionBy("role_group").orderBy("age")  # one row an age
    return means.withColumn("curve", F.sum("mean_change").over(younger))


def aging_curve(spark: SparkSession, root: str) -> DataFrame:
    """How players' value in each role changes with age."""
    ages = staging.counted_box_rows(staging.latest_box(feeds.read_table(spark, root, "box_scores"))).select(*PK, "age")
    return value_by_age(published_league_table(spark, root), ages)
