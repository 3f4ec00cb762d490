"""Households: patron ids connected through shared valid addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorflow.functions import exact_sum
from donorflow.operators.components import connected_components
from donorflow.operators.giving import latest_line_order


def connected_ids(nodes: DataFrame, holdings: DataFrame) -> DataFrame:
    """(patron_id, household_id, size) for every node.

    nodes: one column patron_id (distinct). holdings: (address, patron_id),
    restricted to nodes. An id that shares no address is a household of one.
    """
    found = connected_components(
        holdings.select(F.col("address").alias("group"), F.col("patron_id").alias("member"))
    ).withColumnRenamed("member", "patron_id")
    every = nodes.join(found, "patron_id", "left").select(
        "patron_id", F.coalesce(F.col("component"), F.col("patron_id")).alias("household_id")
    )
    sizes = every.groupBy("household_id").agg(F.count(F.lit(1)).alias("size"))
    return every.join(sizes, "household_id").select("patron_id", "household_id", "size")


def household_totals(members: DataFrame, paid_lines: DataFrame) -> DataFrame:
    """(household_id, lifetime, latest): paid giving and latest gift of each household with a paid line."""
    lines = paid_lines.join(members.select("patron_id", "household_id"), "patron_id")
    latest = F.max_by(F.struct("patron_id", "gift_date", "amount"), latest_line_order())
    return lines.groupBy("household_id").agg(exact_sum(F.col("amount")).alias("lifetime"), latest.alias("latest"))


def joint_giving(members: DataFrame, paid_distinct: DataFrame, episodes: DataFrame) -> DataFrame:
    """(household_id, patron_id, lines, joint_lines) of every member with a dated gift, in households of two or more.

    A joint line lies within a giving episode of another member. A member's own episodes
    never overlap, and each of its gifts lies in one of them. So a gift is joint where at
    least two episodes of the household are open on its day. Gifts and the starts and ends of
    episodes are put in order together, once; no two members are ever paired, however large the household.
    """
    several = members.where(F.col("size") > 1).select("patron_id", "household_id")
    days = (
        paid_distinct.where(F.col("gift_date").isNotNull())
        .groupBy("patron_id", F.col("gift_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(several, "patron_id")
        .select("household_id", "day", "patron_id", "lines", F.lit(0).alias("change"))
    )
    changes = F.array(
        F.struct(F.col("first_gift").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last_gift", 1).alias("day"), F.lit(-1).alias("change")),
    )
    changed = episodes.join(several, "patron_id").select("household_id", F.inline(changes))
    # All changes of a day count on that day.
    until = Window.partitionBy("household_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = days.unionByName(changed, allowMissingColumns=True).withColumn("open", F.sum("change").over(until))
    return placed.where(F.col("patron_id").isNotNull()).groupBy("household_id", "patron_id").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("open") > 1, F.col("lines")).otherwise(0)).alias("joint_lines")
    )


def appeal_recipients(members: DataFrame, contacts: DataFrame, latest: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per household with a working address: the member who gave last and has one.

    contacts: (patron_id, first_name, last_name, company, email). latest: each patron's latest gift_date.
    Members without a dated gift rank last; ties go to the smallest patron id.
    """
    reachable = members.select("household_id", "patron_id").join(contacts.where(F.col("email").isNotNull()), "patron_id")
    ranked = reachable.join(latest.select("patron_id", "gift_date"), "patron_id", "left")
    order = F.struct(F.col("gift_date").isNotNull(), F.coalesce("gift_date", F.lit("0001-01-01").cast("date")), -F.col("patron_id"))
    recipient = F.max_by(F.struct("patron_id", "first_name", "last_name", "company", "email"), order)
    chosen = ranked.groupBy("household_id").agg(recipient.alias("recipient"))
    return chosen.join(totals, "household_id", "left").select(
        "household_id", "recipient.*", "lifetime", F.col("latest.gift_date").alias("latest_gift_date")
    )
