"""Checking the size of a lookup before it is treated as small."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bounded_rows(df: DataFrame, max_rows: int) -> int | None:
    """Row count of a lookup if it is at most max_rows, else None.

    Counting stops early: only max_rows + 1 rows are ever pulled.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None
