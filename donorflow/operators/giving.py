"""Paid giving per donor: lifetime total and latest gift.

All per-donor figures come from one grouped aggregation whose partial step
runs before the shuffle, so the pooled record that holds a large share of all
gift lines is summed piecewise in every task rather than in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.functions import exact_sum, format_money
from donorflow.settings import DEFAULT_RULES, Rules

PAID_COLUMNS = ("row_seq", "patron_id", "amount", "gift_date", "payment_method", "campaign", "received_at")


def is_paid(rules: Rules = DEFAULT_RULES) -> Column:
    """Status is exactly the paid status: case-sensitive, untrimmed."""
    return F.coalesce(F.col("status") == F.lit(rules.paid_status), F.lit(False))


def paid(donations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gift lines whose status is exactly Paid; repeats stay repeats."""
    return donations.where(is_paid(rules)).select(*PAID_COLUMNS)


def latest_line_order() -> Column:
    """Ordering key whose maximum is the latest dated line, smallest row_seq on ties.

    Lines without a gift date rank below every dated line.
    """
    return F.struct(
        F.col("gift_date").isNotNull(),
        F.coalesce(F.col("gift_date"), F.lit("0001-01-01").cast("date")),
        -F.col("row_seq"),
    )


def giving_aggregates() -> list[Column]:
    return [
        exact_sum(F.col("amount")).alias("lifetime"),
        F.count(F.lit(1)).alias("paid_lines"),
        F.max_by(F.struct("row_seq", "gift_date", "amount"), latest_line_order()).alias("_latest"),
    ]


def donor_giving(paid_lines: DataFrame) -> DataFrame:
    """Per non-null patron: lifetime, paid_lines and the latest line, in one pass."""
    return (
        paid_lines.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(*giving_aggregates())
        .select(
            "patron_id",
            "lifetime",
            "paid_lines",
            F.col("_latest.row_seq").alias("latest_row_seq"),
            F.col("_latest.gift_date").alias("latest_gift_date"),
            F.col("_latest.amount").alias("latest_amount"),
        )
    )


def lifetime_donations(paid_lines: DataFrame) -> DataFrame:
    return (
        paid_lines.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(exact_sum(F.col("amount")).alias("lifetime"), F.count(F.lit(1)).alias("paid_lines"))
    )


def latest_donation(paid_lines: DataFrame) -> DataFrame:
    return (
        paid_lines.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.max_by(F.struct("row_seq", "gift_date", "amount"), latest_line_order()).alias("_l"))
        .select("patron_id", "_l.row_seq", "_l.gift_date", "_l.amount")
    )


def donation_summary(paid_lines: DataFrame) -> DataFrame:
    """Formatted lifetime total and latest gift per donor."""
    g = donor_giving(paid_lines)
    return g.select(
        "patron_id",
        format_money(F.col("lifetime")).alias("lifetime_donations"),
        F.date_format("latest_gift_date", "yyyy-MM-dd").alias("most_recent_donation_date"),
        format_money(F.col("latest_amount")).alias("most_recent_donation_amount"),
    )


def attach_giving(records: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the giving summary; records without paid lines get nulls."""
    return records.join(summary, "patron_id", "left")
