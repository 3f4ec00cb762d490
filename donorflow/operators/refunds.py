"""Matching refunds with the gifts they return.

Of one patron's gifts of one amount, a refund returns the latest one that is still
open. Gifts and refunds then nest like brackets: a refund closes the gift
that opened its level. The level of a line follows from how many gifts are open before
it, which running sums and minima give without taking all lines of a
patron into one task; within a level, gifts and refunds take turns, so the first gift
belongs to the first refund, the second to the second, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.operators.sequences import running_minima, running_sums
from donorflow.settings import DEFAULT_RULES, Rules

PURSE = ["patron_id", "amount"]
ORDER = ["gift_date", "row_seq"]


def refund_matches(donations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per refunded line, with the paid line that it returns or null.

    Lines are ordered by gift_date and row_seq. Each refund takes the latest earlier gift of
    the same patron and amount that no refund before it has taken. Lines that were
    delivered more than once count once. Without a patron, an amount or a date, a line matches nothing.
    """
    refunded = F.col("status") == rules.refunded_status
    lines = donations.where(refunded | (F.col("status") == rules.paid_status)).select(*ORDER, *PURSE, refunded.alias("refund"))
    refunds = lines.where("refund").dropDuplicates(["row_seq"])
    complete = F.col("patron_id").isNotNull() & F.col("amount").isNotNull() & F.col("gift_date").isNotNull()
    # Most gifts are never returned: only those that share patron and amount with a refund go on.
    gifts = lines.where(~F.col("refund") & complete).join(refunds.select(*PURSE).distinct(), PURSE, "left_semi").dropDuplicates(["row_seq"])
    moves = gifts.unionByName(refunds.where(complete))

    step = F.when(F.col("refund"), -1).otherwise(1)
    counted = running_sums(moves, PURSE, ORDER, {"after": step}).withColumn("before", F.col("after") - step)
    # Refunds that find no open gift count as well, so what is open is the height above the lowest point so far.
    lowest = running_minima(counted, PURSE, ORDER, {"lowest": F.col("before")})
    still_open = F.col("before") - F.col("lowest")
    level = F.when(F.col("refund"), still_open).otherwise(still_open + 1)
    levels = lowest.select(*PURSE, *ORDER, "refund", level.alias("level")).where("level > 0")
    turns = running_sums(levels, [*PURSE, "level"], ORDER, {"turn": F.when(F.col("refund"), 0).otherwise(1)})
    pairs = turns.groupBy(*PURSE, "level", "turn").agg(
        F.max(F.when(F.col("refund"), F.col("row_seq"))).alias("refund_seq"),
        F.max(F.when(~F.col("refund"), F.col("row_seq"))).alias("paid_row_seq"),
        F.max(F.when(~F.col("refund"), F.col("gift_date"))).alias("paid_date"),
    ).where(F.col("refund_seq").isNotNull())
    return refunds.join(pairs.select(F.col("refund_seq").alias("row_seq"), "paid_row_seq", "paid_date"), "row_seq", "left").select(
        "row_seq", *PURSE, "gift_date", "paid_row_seq", "paid_date"
    )
