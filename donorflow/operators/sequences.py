"""Ordered computations per donor that stay balanced under skew.

A plain window partitioned by patron puts every line of the pooled record in
one task. Running sums here are computed in three bounded steps instead:
range-partition on (keys, order) so a hot key is spread over several
partitions, sum within each partition, then add the totals of the earlier
partitions of the same key, which form a table of at most
(partitions x keys spanning them) rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorflow.operators.lookup import bounded_rows
from donorflow.session import checkpointed


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of `values` within `keys`, ordered by `order`.

    `keys` + `order` must identify a row, so the running sums do not depend
    on how rows are split across partitions. `values` maps each output column
    to the expression it sums; the sums keep that expression's type.
    """
    return _running(df, keys, order, values, F.sum, lambda local, earlier: F.coalesce(local + earlier, local), partitions)


def running_minima(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Like running_sums, with the least value so far instead of the sum."""
    return _running(df, keys, order, values, F.min, F.least, partitions)


def _running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, Column],
    fold: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    partitions: int | None,
) -> DataFrame:
    """Running aggregates whose value over all rows follows from those over parts of them.

    combine takes a row's aggregate within its partition and that of the earlier partitions, null if there are none.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    # The chunk id is written down with the rows (a reliable checkpoint in the
    # shared folder), so both uses below see the same chunks even if adaptive
    # execution would coalesce the range partitions differently, and a lost
    # executor does not change them.
    ranged = checkpointed(
        staged.repartitionByRange(n, *[F.col(c) for c in keys + order]).withColumn("_chunk", F.spark_partition_id())
    )
    inside = Window.partitionBy("_chunk", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "*", *[fold(f"_v_{name}").over(inside).alias(f"_l_{name}") for name in values]
    )
    chunk_totals = ranged.groupBy("_chunk", *keys).agg(*[fold(f"_v_{name}").alias(f"_t_{name}") for name in values])
    before = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        if keys
        else Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = chunk_totals.select(
        "_chunk", *keys, *[fold(f"_t_{name}").over(before).alias(f"_o_{name}") for name in values]
    )
    joined = local.join(offsets, ["_chunk", *keys], "inner")
    out = joined
    for name in values:
        out = out.withColumn(name, combine(F.col(f"_l_{name}"), F.col(f"_o_{name}")))
    drop = ["_chunk"] + [f"_{k}_{name}" for name in values for k in ("v", "l", "o")]
    return out.drop(*drop)


def count_below(df: DataFrame, value: str, out: str, small_rows: int = 100_000) -> DataFrame:
    """Add `out`: how many rows have a strictly smaller `value` (nulls excluded).

    Works on the histogram of distinct values, whose exclusive prefix sum is a
    running sum over a global order; the histogram is then joined back on the
    value. A histogram of at most small_rows rows (checked, not assumed) is
    summed in one task and shipped to every task; a larger one uses the
    range-partitioned running sum.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if bounded_rows(hist, small_rows) is not None:
        earlier = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        below = hist.select(F.col(value), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint").alias(out))
        return df.join(F.broadcast(below), value, "left")
    prefix = running_sums(hist, [], [value], {"_upto": F.col("_n")})
    below = prefix.select(F.col(value), (F.col("_upto") - F.col("_n")).alias(out))
    return df.join(below, value, "left")
