"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from playvalue.plans import jobs
from playvalue.plans.sql import reference_sql
from playvalue.sources.feeds import SCHEMAS

SQL = reference_sql()


def _duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    cols, expected = _duck(root, SQL[name])
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert got == want
