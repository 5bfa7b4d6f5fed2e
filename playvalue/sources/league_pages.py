"""League averages extracted from stored HTML pages.

The four-factors page carries the league turnover rate and the context page the
half-court points per play, half-court offensive-rebound rate and putback points per play.
Each sits in the ``td`` cells classed ``stat`` and ``value`` of the ``league_averages`` row
in the table's ``thead``. The pages are regular enough for anchored regular expressions,
which keep the work inside Spark (no HTML parser is needed on the executors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import SK
from playvalue.functions.exprs import WHITESPACE_CLASS

# Table id per page kind, and the zero-based cell positions read from its averages row.
PAGE_TABLES = {
    "four_factors": ("league_four_factors", {"tov_pct": 5}),
    "context": ("league_offense_halfcourt_and_putbacks",
                {"hc_pts_per_play": 1, "hc_oreb_pct": 2, "pb_pts_per_play": 6}),
}
VALUE_NAMES = ["tov_pct", "hc_pts_per_play", "hc_oreb_pct", "pb_pts_per_play"]

_CELL = (r'<td\b(?=[^>]*\bclass\s*=\s*"(?=[^"]*\bstat\b)(?=[^"]*\bvalue\b)[^"]*")'
         r'[^>]*>(.*?)</td>')
_ROW = (r'(?s)<tr\b[^>]*\bclass\s*=\s*"[^"]*\bleague_averages\b[^"]*"[^>]*>(.*?)</tr>')


def _table_body(table_id: str):
    return (r'(?s)<table\b[^>]*\bid\s*=\s*"' + table_id + r'"[^>]*>(.*?)</table>')


def _cell_value(cells, index: int):
    raw = F.get(cells, F.lit(index))
    text = F.regexp_replace(raw, WHITESPACE_CLASS, "")
    text = F.regexp_replace(text, "%$", "")
    return text.try_cast("double")


def page_values(pages: DataFrame) -> DataFrame:
    """One row per page with its extracted values and an error reason (NULL when fine)."""
    out = pages
    table_expr = F.lit(None).cast("string")
    for kind, (table_id, _) in PAGE_TABLES.items():
        table_expr = F.when(F.col("page_kind") == kind,
                            F.regexp_extract("html", _table_body(table_id), 1)).otherwise(
            table_expr)
    out = out.withColumn("_table", table_expr)
    out = out.withColumn("_thead", F.regexp_extract("_table", r"(?s)<thead\b[^>]*>(.*?)</thead>", 1))
    out = out.withColumn("_row", F.regexp_extract("_thead", _ROW, 1))
    out = out.withColumn("_cells", F.when(F.col("_row") != "", F.regexp_extract_all(
        "_row", F.lit("(?s)" + _CELL), 1)))
    for kind, (_, cells) in PAGE_TABLES.items():
        for name, index in cells.items():
            out = out.withColumn(name, F.when(F.col("page_kind") == kind,
                                              _cell_value(F.col("_cells"), index)))
    wanted = {kind: list(cells) for kind, (_, cells) in PAGE_TABLES.items()}
    missing_value = F.lit(False)
    for kind, names in wanted.items():
        any_null = F.lit(False)
        for name in names:
            any_null = any_null | F.col(name).isNull()
        missing_value = missing_value | ((F.col("page_kind") == kind) & any_null)
    error = (F.when(~F.col("page_kind").isin(*PAGE_TABLES), F.lit("unknown page kind"))
             .when(F.col("_table") == "", F.lit("league table not found"))
             .when(F.col("_row") == "", F.lit("league averages row not found"))
             .when(missing_value, F.lit("missing or unreadable value")))
    return out.withColumn("error", error).drop("_table", "_thead", "_row", "_cells")


def latest_pages(pages: DataFrame) -> DataFrame:
    """For each season and page kind, the page fetched last."""
    latest = pages.groupBy(*SK, "page_kind").agg(F.max("fetched_at").alias("_last"))
    return (pages.join(F.broadcast(latest), on=[*SK, "page_kind"])
            .where(F.col("fetched_at") == F.col("_last")).drop("_last"))


def league_averages(pages: DataFrame) -> DataFrame:
    """Season parameters: the four averages, half-court PPP ``h`` and turnover penalty ``k``.

    h = hc_pts_per_play / 100 and k = -(hc_oreb_pct / 100) * (pb_pts_per_play / 100).
    """
    values = page_values(latest_pages(pages))
    agg = values.groupBy(*SK).agg(*[F.max(n).alias(n) for n in VALUE_NAMES])
    h = F.col("hc_pts_per_play") / 100.0
    k = -(F.col("hc_oreb_pct") / 100.0) * (F.col("pb_pts_per_play") / 100.0)
    ok = F.lit(True)
    for n in VALUE_NAMES:
        ok = ok & F.col(n).isNotNull()
    return agg.select(*SK, *VALUE_NAMES, h.alias("h"), k.alias("k"), ok.alias("ok"))
