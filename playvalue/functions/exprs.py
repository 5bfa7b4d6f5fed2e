"""Null-aware arithmetic helpers built from Spark's own column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_div(num, den) -> Column:
    """num / den, NULL when den is NULL or 0 (never an error, never infinity)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def clamp(value, low, high) -> Column:
    """min(max(value, low), high) that keeps NULL (``greatest``/``least`` would skip it)."""
    value = col(value)
    low = low if isinstance(low, Column) else F.lit(low)
    high = high if isinstance(high, Column) else F.lit(high)
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(value, low), high))


def strict_min(a, b) -> Column:
    a, b = col(a), col(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(F.least(a, b))


def zero(c) -> Column:
    """NULL counted as 0."""
    return F.coalesce(col(c).cast("double"), F.lit(0.0))


def round_even(c, places: int = 0) -> Column:
    """Round half to even, as pandas and Python do."""
    return F.bround(col(c).cast("double"), places)


# Python's notion of white space: Unicode separators, ASCII controls 9-13 and 28-31, NEL.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text (Unicode white space included)."""
    c = col(c)
    return c.isNull() | c.rlike("^" + WHITESPACE_CLASS + "*$")


def unit_divisor(unit: str, gp: str = "gp", minutes: str = "minutes",
                 off_poss: str = "off_poss") -> Column:
    """Divisor of a per-unit rate: games; minutes / 36; offensive possessions / 75.

    A NULL input (or zero games) gives NULL, never a floor value.
    """
    if unit == "g":
        g = F.col(gp).cast("double")
        return F.when(g > 0, g)
    if unit == "36":
        m = F.col(minutes).cast("double")
        return F.when(m.isNotNull(), F.greatest(m, F.lit(1e-9)) / 36.0)
    p = F.col(off_poss).cast("double")
    return F.when(p.isNotNull(), F.greatest(p, F.lit(1e-9)) / 75.0)


def coerce_types(df, schema):
    """Type an all-string table: blank or unparseable numbers become NULL, 'True' and
    'False' become booleans, text stays as given. ``schema`` is a StructType."""
    from pyspark.sql.types import BooleanType, StringType
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, BooleanType):
            text = F.regexp_replace(c, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
            cols.append(F.when(text == "True", True).when(text == "False", False)
                        .alias(field.name))
        else:
            text = F.regexp_replace(c, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
            value = text.try_cast("double")
            value = F.when(F.isnan(value), None).otherwise(value)
            cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
