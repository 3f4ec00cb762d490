"""Yearly giving statements: which gift lines they state, their totals and what a newer export corrects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.functions import exact_sum
from donorflow.functions.money import TOTAL_TYPE
from donorflow.operators.sequences import running_sums

PARTS = 8  # one patron's lines are judged in so many parts


def judge_lines(paid_distinct: DataFrame, constituents: DataFrame) -> DataFrame:
    """Add year and reason to every distinct paid line.

    reason is null for a line that belongs on a statement. Any other line has the first
    that fits: its patron is unknown, its gift date is, or its amount is not above zero.
    Every known patron meets its lines in PARTS parts, so that one with very many lines, or the lines
    without a patron, are not the work of one task, whatever is done with the lines next. The hint keeps
    the patrons, whose number the size of their files doesn't tell, out of every task's memory.
    """
    parts = F.explode(F.array(*map(F.lit, range(PARTS)))).alias("_part")
    known = constituents.where(F.col("patron_id").isNotNull()).select("patron_id", parts).distinct()
    reason = (
        F.when(F.col("_known").isNull(), "unknown_patron")
        .when(F.col("gift_date").isNull(), "undated")
        .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "faulty_amount")
    )
    joined = paid_distinct.withColumn("_part", F.pmod(F.hash("row_seq"), F.lit(PARTS))).join(
        known.withColumn("_known", F.lit(True)).hint("merge"), ["patron_id", "_part"], "left"
    )
    return joined.select(
        "row_seq", "patron_id", F.year("gift_date").alias("year"), "gift_date", "amount", "payment_method", "campaign",
        reason.alias("reason"),
    )


def statement_totals(judged: DataFrame) -> DataFrame:
    """(patron_id, year, lines, total) of every statement."""
    stated = judged.where(F.col("reason").isNull())
    return stated.groupBy("patron_id", "year").agg(F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount")).alias("total"))


def number_lines(judged: DataFrame) -> DataFrame:
    """The stated lines, numbered within their statement by gift date and row_seq, however many one patron has."""
    stated = judged.where(F.col("reason").isNull()).drop("reason")
    return running_sums(stated, ["patron_id", "year"], ["gift_date", "row_seq"], {"line": F.lit(1).cast("bigint")})


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Statements that differ between two exports, with what to do about each.

    Both sides are added up in one grouping, so a statement that only one of them has needs no outer join.
    """
    none, zero = F.lit(0).cast("bigint"), F.lit(0).cast(TOTAL_TYPE)
    sides = old.select(
        "patron_id", "year", F.col("lines").alias("old_lines"), F.col("total").alias("old_total"), none.alias("new_lines"), zero.alias("new_total")
    ).unionByName(new.select(
        "patron_id", "year", none.alias("old_lines"), zero.alias("old_total"), F.col("lines").alias("new_lines"), F.col("total").alias("new_total")
    ))
    both = sides.groupBy("patron_id", "year").agg(
        F.sum("old_lines").alias("old_lines"), exact_sum(F.col("old_total")).alias("old_total"),
        F.sum("new_lines").alias("new_lines"), exact_sum(F.col("new_total")).alias("new_total"),
    )
    action = F.when(F.col("old_lines") == 0, "issue").when(F.col("new_lines") == 0, "withdraw").otherwise("replace")
    differs = (F.col("old_lines") != F.col("new_lines")) | (F.col("old_total") != F.col("new_total"))
    return both.where(differs).select(
        "patron_id", "year", action.alias("action"), "old_lines", "old_total", "new_lines", "new_total"
    )
