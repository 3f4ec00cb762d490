"""Bursts: gift lines of one patron that reach the export shortly after each other.

A sign of double entry or card testing. Each batch of the stream only writes its own
pieces: the bursts that its lines form within a day. Pieces of all batches are joined
when bursts are read, so the result is the same however the lines are split
into batches, in whatever order they come, and after any stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorflow.functions import exact_sum
from donorflow.streaming.gifts import read_batches, run_batches, write_batch

BURSTS = "patron_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, lines bigint, total decimal(28,2)"
COLUMNS = [column.split()[0] for column in BURSTS.split(", ")]


def joined_pieces(pieces: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Join pieces of the same keys that start at most `minutes` after all earlier ones have ended."""
    ordered = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("burst_start") > reached + F.make_dt_interval(mins=F.lit(minutes))
    numbered = pieces.withColumn("_new", F.when(apart, 1).otherwise(0)).withColumn(
        "_burst", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("lines").alias("lines"), exact_sum(F.col("total")).alias("total"),
    ).drop("_burst")


def within_days(pieces: DataFrame, minutes: int) -> DataFrame:
    """Pieces joined within each day, which is added as a column; no piece reaches over midnight."""
    return joined_pieces(pieces.withColumn("day", F.to_date("burst_start")), ["patron_id", "day"], minutes)


def lines_as_pieces(lines: DataFrame) -> DataFrame:
    """Each line of a known patron as a piece of its own; lines of one moment are counted together."""
    return lines.where(F.col("patron_id").isNotNull()).groupBy("patron_id", F.col("received_at").alias("burst_start")).agg(
        F.first("received_at").alias("burst_end"), F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount")).alias("total")
    )


def find_bursts(pieces: DataFrame, minutes: int = 60) -> DataFrame:
    """Bursts of at least two lines, from pieces that don't reach over midnight.

    Only the first and the last piece of a patron's day can go on in another day. So
    what is ordered for a patron as a whole has two rows a day at most, however many lines it has.
    Each piece between them is a group of its own.
    """
    day = Window.partitionBy("patron_id", "day").orderBy("burst_start")
    border = F.lag("burst_start").over(day).isNull() | F.lead("burst_start").over(day).isNull()
    daily = within_days(pieces, minutes).withColumn("between", F.when(~border, F.col("burst_start")))
    possible = daily.where("between is null or lines > 1")
    return joined_pieces(possible, ["patron_id", "between"], minutes).where("lines > 1").select(*COLUMNS)


def donation_bursts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, minutes: int = 60, files_per_batch: int = 1
) -> DataFrame:
    """Take in what is new in the source and return all bursts so far, open ones included.

    Redelivered lines count once. A line belongs to a burst if it was received at most
    `minutes` after the line before it. Run again after a stop, or with new files, and it resumes.
    """

    def keep_pieces(lines: DataFrame, batch_id: int) -> None:
        found = within_days(lines_as_pieces(lines), minutes).select(*COLUMNS)
        write_batch(found.withColumn("received_at", F.col("burst_start")), f"{table_dir}/pieces", batch_id)

    run_batches(spark, source_dir, f"{table_dir}/lines", checkpoint_dir, files_per_batch, keep_pieces)
    return find_bursts(read_batches(spark, f"{table_dir}/pieces", BURSTS).select(*COLUMNS), minutes)
