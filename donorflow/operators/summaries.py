"""Small mergeable summaries of large gift histories.

A summary has a bounded size however many gifts it covers, and summaries can be combined later
without reading the gifts again: sets of donors can be united and intersected (theta sketches),
distributions of amounts can be merged (KLL sketches). Write the tables of summaries down and add
new months to them as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 14 donors are kept of each campaign: exact up to there, then within about 1 % of the donors to either campaign.
DONOR_BITS = 14
#: Ranks in merged summaries are off by about 0.4 % of the gifts.
AMOUNT_SIZE = 800
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def donor_summaries(paid: DataFrame) -> DataFrame:
    """(campaign, donors): the set of paying donors of each campaign."""
    given = paid.where(F.col("campaign").isNotNull() & F.col("patron_id").isNotNull())
    return given.groupBy("campaign").agg(F.theta_sketch_agg("patron_id", DONOR_BITS).alias("donors"))


def shared_donors(summaries: DataFrame) -> DataFrame:
    """For each two campaigns, about how many donors gave to both and to either of them."""
    first = summaries.select(F.col("campaign").alias("campaign_a"), F.col("donors").alias("a"))
    second = summaries.select(F.col("campaign").alias("campaign_b"), F.col("donors").alias("b"))
    return first.join(second, F.col("campaign_a") < F.col("campaign_b")).select(
        "campaign_a", "campaign_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("both_estimate"),
        F.theta_sketch_estimate(F.theta_union("a", "b", DONOR_BITS)).cast("double").alias("either_estimate"),
    )


def amount_summaries(paid: DataFrame) -> DataFrame:
    """(campaign, month, lines, amounts): the distribution of paid amounts of each campaign and month."""
    given = paid.where(F.col("amount").isNotNull() & F.col("gift_date").isNotNull())
    return given.groupBy("campaign", F.trunc("gift_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_SIZE).alias("amounts")
    )


def period_quantiles(months: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of each campaign by year ('2021'), quarter ('2021-Q1') and over all time ('all')."""
    year = F.year("month").cast("string")
    periods = F.array(year, F.concat(year, F.lit("-Q"), F.quarter("month").cast("string")), F.lit("all"))
    merged = months.select("campaign", F.explode(periods).alias("period"), "lines", "amounts").groupBy("campaign", "period").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_double("amounts", AMOUNT_SIZE).alias("amounts")
    )
    return merged.select(
        "campaign", "period", "lines", *[F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    )
