"""What jobs write on their way: wide tables are written once, as results, not again between the steps."""

import pyarrow.parquet as pq

from playvalue.operators import master
from playvalue.plans.season_model import SeasonModel
from playvalue.session import cut_lineage


def test_wide_tables_hold_no_dictionaries(spark):
    file = cut_lineage(spark.range(100).selectExpr("rand(1) AS value"), "numbers", wide=True).inputFiles()[0]
    assert not pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).has_dictionary_page


def written_columns(monkeypatch, module_or_class, name):
    """The columns of each table written through ``name`` from here on."""
    written, write = [], getattr(module_or_class, name)

    def spy(*args, **kwargs):
        df = next(a for a in args if hasattr(a, "columns"))
        written.append(df.columns)
        return write(*args, **kwargs)

    monkeypatch.setattr(module_or_class, name, spy)
    return written


def test_league_table_and_master_write_no_wide_rows_between_steps(spark, sf0001, monkeypatch):
    stages = written_columns(monkeypatch, SeasonModel, "_cut")
    model = SeasonModel(spark, sf0001)
    table = model.league_table
    assert stages and not any("g_total_pc" in columns for columns in stages)
    assert not any("iso_fgm" in columns or "scoring_plays" in columns for columns in stages)

    tables = written_columns(monkeypatch, master, "cut_lineage")
    rows, _ = master.build_master(table, model.aliases)
    assert tables == [["_raw", "_name"]]
    assert len(rows.columns) == len(table.columns) + 1
