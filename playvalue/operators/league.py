"""The 151-column league table, labelled as the published contract names its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playvalue.constants import (CONTRACT_LABELS, FLAG_COLUMNS, UNITS,
                                 block_labels, pc_label)
from playvalue.functions.exprs import is_blank, unit_divisor
from playvalue.operators.model import GATES, rate, rating

BLOCK_GROUPS = ["on_ball", "partner", "space", "crash", "transition", "total", "scoring",
                "playmaking", "half_court", "off_ball"]


def _block(group: str) -> list[tuple[str, Column]]:
    """(label, expression) for the ten columns of one role group."""
    labels = block_labels(group)
    exprs = ([rate(group, "prf", u) for u in UNITS] + [rate(group, "plays", u) for u in UNITS]
             + [rating(group)] + [rate(group, "pc", u) for u in UNITS])
    return list(zip(labels, exprs))


def _adjusted(group: str, unit: str) -> Column:
    """PC rate plus the floor-raising bonus (0 for players without one), same gate."""
    return F.when(F.col(GATES[group]), F.col(f"g_{group}_pc") / unit_divisor(unit)
                  + F.coalesce(F.col(f"floor_{unit}"), F.lit(0.0)))


def league_table_columns(values: DataFrame) -> DataFrame:
    """Select the contract columns (plus ``player_id``) from the valued player rows.

    Rows without a box-score name ("ghosts": players seen only in a secondary feed) take
    part in every league aggregate upstream and are dropped only here.
    """
    cols: dict[str, Column] = {
        "Player": F.col("player_name"),
        "Year": F.col("season"),
        "Season type": F.col("season_type"),
        "Tm": F.col("team_abbreviation"),
        "Games": F.col("gp").cast("double"),
        "Minutes": F.col("minutes").cast("double"),
        "Possessions": F.col("off_poss").cast("double"),
        "Years experience": F.lit(None).cast("double"),
    }
    for g in BLOCK_GROUPS:
        for label, expr in _block(g):
            cols[label] = expr
    cols["% Playmaking"] = F.col("pct_playmaking")
    for u in UNITS:
        cols[f"Floor raising PC/{u}"] = F.when(F.col("has_on_ball"), F.col(f"floor_{u}"))
        cols[pc_label("on_ball", u, True)] = _adjusted("on_ball", u)
        cols[pc_label("total", u, True)] = _adjusted("total", u)
        cols[pc_label("half_court", u, True)] = _adjusted("half_court", u)
    cols["Total creation usage"] = F.col("total_usage")
    cols["On-ball creation usage"] = F.col("on_ball_usage")
    cols["Off-ball creation usage"] = F.col("off_ball_usage")
    cols["Transition creation usage"] = F.col("transition_usage")
    cols["On-ball share"] = F.col("on_ball_share")
    cols["On-ball playmaking ratio"] = F.col("on_ball_playmaking_ratio")
    for u in UNITS:
        div = unit_divisor(u)
        cols[f"On-ball Scoring PC/{u}"] = F.when(F.col("has_on_ball"),
                                                 F.col("on_ball_pab") / div)
        cols[f"On-ball Playmaking PC/{u}"] = F.when(F.col("has_on_ball"),
                                                    F.coalesce("hc_pab", F.lit(0.0)) / div)
    for label, flag in FLAG_COLUMNS:
        cols[label] = F.col(flag)
    missing = [c for c in CONTRACT_LABELS if c not in cols]
    if missing:
        raise ValueError(f"league table columns not built: {missing}")
    selected = [cols[c].alias(c) for c in CONTRACT_LABELS]
    out = values.where(~is_blank("player_name")).select(*selected, "player_id")
    return out
