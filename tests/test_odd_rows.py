"""The dirty table set (nulls, repeated rows and keys) runs through every stage."""

from pyspark.sql import functions as F

from playvalue.plans import jobs


def test_league_table_on_odd_rows(spark, odd_root):
    lt = jobs.league_table(spark, odd_root)
    assert lt.count() > 0
    bad = jobs.check_identities(spark, odd_root).where(~F.col("ok")).collect()
    assert bad == []


def test_landing_keeps_duplicate_ids_with_different_values(spark, odd_root):
    dups = jobs.duplicate_keys(spark, odd_root).collect()
    assert all(r.n_rows >= 2 for r in dups)


def test_quarantined_pages_yield_no_entries(spark, odd_root):
    from playvalue.sources import feeds, pbp
    pages = pbp.parse_pages(feeds.read_table(spark, odd_root, "pbp_payloads"))
    bad = pages.where(F.col("quarantine_reason").isNotNull()).select("payload_id").collect()
    entries = jobs.land_pbp_totals(spark, odd_root)
    ids = {r.payload_id for r in bad}
    assert ids
    assert entries.where(F.col("payload_id").isin(*ids)).count() == 0
