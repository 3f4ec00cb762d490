"""Each query with a DuckDB statement beside it gives the same multiset of rows."""

import pytest

from donorflow.plans import core, followup, reports
from tests.helpers import diff, duckdb_rows, rows_of

QUERIES_WITH_SQL = {
    name: (getattr(mod, name), getattr(mod, f"{name.upper()}_SQL"))
    for mod in (core, followup, reports)
    for name in dir(mod)
    if hasattr(mod, f"{name.upper()}_SQL") and getattr(getattr(mod, name), "__module__", "") == mod.__name__
}


def test_statements_found():
    assert len(QUERIES_WITH_SQL) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITH_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    query, sql = QUERIES_WITH_SQL[name]
    df = query(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df.collect())
    want = rows_of(expected)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}: spark-only {only_spark}, sql-only {only_sql}"


def test_tag_counts_order(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = [tuple(r) for r in core.tag_counts(spark, data_dir).collect()]
    _, want = duckdb_rows(data_dir, core.TAG_COUNTS_SQL)
    assert got == [tuple(r) for r in want]
