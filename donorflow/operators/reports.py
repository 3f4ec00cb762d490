"""Giving and data-health reports over the scanned donor tables.

Reports aggregate first and join afterwards, so joins meet one row per key.
Scalars such as "the latest gift date" are scalar subqueries, evaluated once
by Spark and never collected by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorflow.functions import exact_sum, is_well_formed, mail_domain
from donorflow.functions.money import TOTAL_TYPE
from donorflow.operators import contacts, giving
from donorflow.operators.sequences import count_below, running_sums
from donorflow.session import checkpointed
from donorflow.settings import DEFAULT_RULES, Rules

def _dated() -> Column:
    return F.col("gift_date").isNotNull()


def _has_donor() -> Column:
    return F.col("patron_id").isNotNull()


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount")).alias("total")]


def giving_by_campaign_year(paid: DataFrame) -> DataFrame:
    return (
        paid.where(_dated())
        .groupBy("campaign", F.year("gift_date").alias("year"))
        .agg(*_totals(), F.count_distinct("patron_id").alias("donors"))
    )


def monthly_giving(paid: DataFrame) -> DataFrame:
    return (
        paid.where(_dated())
        .groupBy(F.trunc("gift_date", "month").alias("month"))
        .agg(*_totals(), F.count_distinct("patron_id").alias("donors"))
    )


def payment_method_mix(paid: DataFrame) -> DataFrame:
    return paid.where(_dated()).groupBy("payment_method", F.year("gift_date").alias("year")).agg(*_totals())


def _donor_years(paid: DataFrame) -> DataFrame:
    return paid.where(_dated() & _has_donor()).select("patron_id", F.year("gift_date").alias("year")).distinct()


def donor_retention(paid: DataFrame) -> DataFrame:
    """Donors of each year and how many of them gave again the next year."""
    years = _donor_years(paid)
    again = years.select("patron_id", (F.col("year") - 1).alias("year"), F.lit(True).alias("again"))
    last_year = years.agg(F.max("year"))
    return (
        years.join(again, ["patron_id", "year"], "left")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("donors"), F.count("again").alias("retained"))
        .where(F.col("year") < last_year.scalar())
        .withColumn("rate", F.col("retained").cast("double") / F.col("donors").cast("double"))
    )


def new_donors_by_year(paid: DataFrame) -> DataFrame:
    """Donors by year of first dated paid gift, with what they gave that year."""
    per_year = (
        paid.where(_dated() & _has_donor())
        .groupBy("patron_id", F.year("gift_date").alias("year"))
        .agg(exact_sum(F.col("amount")).alias("total"))
    )
    first = per_year.groupBy("patron_id").agg(F.min_by(F.struct("year", "total"), "year").alias("f"))
    return first.groupBy(F.col("f.year").alias("year")).agg(
        F.count(F.lit(1)).alias("new_donors"), exact_sum(F.col("f.total")).alias("first_year_total")
    )


def lapsed_donors(paid: DataFrame) -> DataFrame:
    """Donors whose latest dated paid gift is more than 365 days before the latest gift overall."""
    as_of = paid.agg(F.max("gift_date")).scalar()
    per_donor = (
        paid.where(_has_donor())
        .groupBy("patron_id")
        .agg(F.max("gift_date").alias("last_gift"), exact_sum(F.col("amount")).alias("lifetime"))
        .where(F.col("last_gift").isNotNull())
    )
    return per_donor.select(
        "patron_id", "last_gift", F.datediff(as_of, F.col("last_gift")).cast("int").alias("days_since"), "lifetime"
    ).where(F.col("days_since") > 365)


def top_donors(lifetime: DataFrame, k: int = 100) -> DataFrame:
    """The k largest lifetime totals, ties to the smaller patron id."""
    top = lifetime.orderBy(F.desc("lifetime"), F.asc("patron_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("lifetime"), F.asc("patron_id"))).cast("int").alias("rank"),
        "patron_id",
        "lifetime",
    )


def donor_tiers(lifetime: DataFrame) -> DataFrame:
    life = F.col("lifetime")
    tier = (
        F.when(life < 100, "under_100")
        .when(life < 1000, "100_to_999")
        .when(life < 10000, "1000_to_9999")
        .when(life < 100000, "10000_to_99999")
        .otherwise("100000_plus")
    )
    return lifetime.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("donors"), exact_sum(F.col("lifetime")).alias("total")
    )


def gift_size_bands(paid: DataFrame) -> DataFrame:
    a = F.col("amount")
    band = (
        F.when(a <= 0, "non_positive")
        .when(a < 100, "under_100")
        .when(a < 1000, "100_to_999")
        .when(a < 10000, "1000_to_9999")
        .otherwise("10000_plus")
    )
    return paid.where(a.isNotNull()).groupBy(band.alias("band")).agg(*_totals())


def refund_rate_by_campaign(donations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    paid_n = F.count_if(F.col("status") == F.lit(rules.paid_status))
    refunded_n = F.count_if(F.col("status") == F.lit(rules.refunded_status))
    return (
        donations.groupBy("campaign")
        .agg(paid_n.alias("paid"), refunded_n.alias("refunded"))
        .withColumn(
            "refund_rate",
            F.when(
                (F.col("paid") + F.col("refunded")) > 0,
                F.col("refunded").cast("double") / (F.col("paid") + F.col("refunded")).cast("double"),
            ),
        )
    )


def rfm_segments(paid: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5.

    A score is 1 + floor(5 * share of donors strictly worse); the counts of
    donors below a value come from value histograms, so no window ever spans
    all donors.
    """
    donors = (
        paid.where(_has_donor())
        .groupBy("patron_id")
        .agg(
            F.max("gift_date").alias("last_gift"),
            F.count(F.lit(1)).alias("frequency"),
            exact_sum(F.col("amount")).alias("monetary"),
        )
        .where(F.col("last_gift").isNotNull())
    )
    # Written down once: the scores below read the donors several times.
    donors = checkpointed(donors)
    as_of, n = donors.agg(F.max("last_gift"), F.count(F.lit(1))).first()
    scored = donors.withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("last_gift")).cast("int"))
    # Larger recency is worse, so count donors with larger recency via its negation.
    scored = scored.withColumn("_neg_recency", -F.col("recency_days"))
    scored = count_below(scored, "frequency", "_f_below")
    scored = count_below(scored, "monetary", "_m_below")
    scored = count_below(scored, "_neg_recency", "_r_below")

    def score(below: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / n)).cast("int")

    return scored.select(
        "patron_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_below").alias("r_score"),
        score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    )


def approx_campaign_donors(paid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct donors per campaign and year from mergeable HLL sketches.

    Sketches combine map-side, so only one small sketch per group and task is
    shuffled. Small groups stay in the sketch's exact list mode.
    """
    return (
        paid.where(_dated() & _has_donor())
        .groupBy("campaign", F.year("gift_date").alias("year"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patron_id", lg_k)).cast("double").alias("donors_estimate"))
    )


def gift_amount_quantiles(paid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles and 90th percentile of paid amounts per campaign (rank error <= lines/accuracy)."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        paid.where(F.col("amount").isNotNull())
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "campaign",
            "lines",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p90"),
        )
    )


def top_tags(tag_rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tags. Counting combines map-side, so it is exact at the price of an estimate."""
    counts = tag_rows.groupBy(F.col("tag").alias("tag_name")).agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("tag_name")).limit(k)


def status_breakdown(donations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return donations.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("amount")).alias("amount_total"),
    ).withColumn("counted", F.coalesce(F.col("status") == F.lit(rules.paid_status), F.lit(False)))


def gifts_per_donor_histogram(paid: DataFrame) -> DataFrame:
    per = paid.where(_has_donor()).groupBy("patron_id").agg(F.count(F.lit(1)).alias("gifts"))
    return per.groupBy("gifts").agg(F.count(F.lit(1)).alias("donors"))


def campaign_donor_rank(paid: DataFrame, k: int = 10) -> DataFrame:
    """Top k donors per campaign; the rank filter is applied in every task before the shuffle."""
    per = paid.where(F.col("campaign").isNotNull() & _has_donor()).groupBy("campaign", "patron_id").agg(
        exact_sum(F.col("amount")).alias("total")
    )
    w = Window.partitionBy("campaign").orderBy(F.desc("total"), F.asc("patron_id"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("campaign", "rank", "patron_id", "total")
    )


def yoy_donor_change(paid: DataFrame) -> DataFrame:
    per = (
        paid.where(_dated() & _has_donor())
        .groupBy("patron_id", F.year("gift_date").alias("year"))
        .agg(exact_sum(F.col("amount")).alias("total"))
    )
    last_year = per.agg(F.max("year")).scalar()
    prev = per.select("patron_id", (F.col("year") + 1).alias("year"), F.col("total").alias("previous"))
    zero = F.lit(0).cast(TOTAL_TYPE)
    return (
        per.join(prev, ["patron_id", "year"], "full")
        .where(F.col("year") <= last_year)
        .select(
            "patron_id",
            "year",
            F.coalesce("total", zero).alias("total"),
            F.coalesce("previous", zero).alias("previous"),
        )
        .withColumn("change", (F.col("total") - F.col("previous")).cast("decimal(29,2)"))
    )


def distinct_lines(donations: DataFrame) -> DataFrame:
    """One line per row_seq; copies of a line are identical, so any one will do."""
    return donations.dropDuplicates(["row_seq"])


def donor_running_totals(paid_distinct: DataFrame) -> DataFrame:
    lines = paid_distinct.where(_has_donor() & _dated() & F.col("amount").isNotNull()).select(
        "row_seq", "patron_id", "gift_date", "amount"
    )
    out = running_sums(
        lines,
        ["patron_id"],
        ["gift_date", "row_seq"],
        {"gift_no": F.lit(1).cast("bigint"), "running_total": F.col("amount").cast(TOTAL_TYPE)},
    )
    return out.select(
        "row_seq", "patron_id", "gift_date", "amount", "gift_no", F.col("running_total").cast(TOTAL_TYPE).alias("running_total")
    )


def rolling_12_month_giving(paid: DataFrame) -> DataFrame:
    """Per donor and month: that month's giving and the twelve months ending with it.

    Rows are first reduced to one per donor and month, so the window holds at
    most one row per calendar month of a donor.
    """
    monthly = (
        paid.where(_has_donor() & _dated())
        .groupBy("patron_id", F.trunc("gift_date", "month").alias("month"))
        .agg(exact_sum(F.col("amount")).alias("month_total"))
        .withColumn("_m", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("patron_id").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "patron_id", "month", "month_total", F.sum("month_total").over(w).cast(TOTAL_TYPE).alias("rolling_total")
    )


def giving_episodes(paid_distinct: DataFrame, gap_days: int = 365) -> DataFrame:
    """Runs of gifts per donor separated by gaps of more than gap_days.

    Lines are first reduced to one row per donor and gift day; episodes only
    depend on the sorted distinct days.
    """
    days = (
        paid_distinct.where(_has_donor() & _dated())
        .groupBy("patron_id", "gift_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total"))
    )
    w = Window.partitionBy("patron_id").orderBy("gift_date")
    starts = days.withColumn(
        "_new",
        F.when(
            F.lag("gift_date").over(w).isNull()
            | (F.datediff(F.col("gift_date"), F.lag("gift_date").over(w)) > gap_days),
            1,
        ).otherwise(0),
    ).withColumn("episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return starts.groupBy("patron_id", "episode").agg(
        F.min("gift_date").alias("first_gift"),
        F.max("gift_date").alias("last_gift"),
        F.sum("lines").alias("lines"),
        exact_sum(F.col("total")).alias("total"),
    )


def orphan_donations(donations: DataFrame, constituents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Donors with gift lines but no constituent record."""
    paid_flag = giving.is_paid(rules)
    per = (
        donations.where(_has_donor())
        .groupBy("patron_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(paid_flag).alias("paid_lines"),
            exact_sum(F.when(paid_flag, F.col("amount"))).alias("paid_total"),
        )
    )
    known = constituents.where(_has_donor()).select("patron_id").distinct()
    return per.join(known, "patron_id", "left_anti")


def orphan_emails(emails: DataFrame, constituents: DataFrame) -> DataFrame:
    known = constituents.where(_has_donor()).select("patron_id").distinct()
    return emails.where(_has_donor()).join(known, "patron_id", "left_anti").select("row_seq", "patron_id", "email")


def redelivered_donations(donations: DataFrame) -> DataFrame:
    return donations.groupBy("row_seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


CONFLICT_FIELDS = (
    "first_name",
    "last_name",
    "date_entered",
    "primary_email",
    "company",
    "salutation",
    "job_title",
    "tags",
    "marital_status",
)


def duplicate_id_conflicts(constituents: DataFrame, duplicated: DataFrame) -> DataFrame:
    """Fields whose values differ between the records of a duplicated id."""
    records = constituents.join(duplicated.select("patron_id"), "patron_id", "left_semi")
    long = records.select(
        "patron_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in CONFLICT_FIELDS])
        ).alias("fv"),
    )
    return (
        long.groupBy("patron_id", F.col("fv.field").alias("field"))
        .agg(
            (F.count_distinct(F.col("fv.value")) + F.max(F.col("fv.value").isNull().cast("int"))).alias(
                "distinct_values"
            )
        )
        .where(F.col("distinct_values") > 1)
        .withColumn("distinct_values", F.col("distinct_values").cast("bigint"))
    )


def email_domain_report(emails: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lookup = verdicts.select(F.col("domain"), F.col("deliverable").alias("_verdict"))
    rows = emails.where(F.col("email").isNotNull()).select(
        mail_domain(F.col("email")).alias("domain"), is_well_formed(F.col("email"), rules.email_pattern).alias("ok")
    )
    return (
        rows.join(lookup, "domain", "left")
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("addresses"),
            F.count_if(~F.col("ok")).alias("malformed"),
            F.count_if(F.col("_verdict") == F.lit(False)).alias("undeliverable"),
            F.max(F.col("_verdict").isNotNull()).alias("listed"),
        )
    )


def held_addresses(constituents: DataFrame, valid: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (address, patron_id): valid listed and valid primary addresses, lower-cased."""
    primaries = contacts.flag_primary(constituents, verdicts, rules).where(F.col("primary_valid") & _has_donor())
    listed = valid.where(_has_donor()).select(F.lower("email").alias("address"), "patron_id")
    return listed.unionByName(primaries.select(F.lower("primary_email").alias("address"), "patron_id")).distinct()


def shared_email_addresses(held: DataFrame) -> DataFrame:
    return held.groupBy("address").agg(F.count(F.lit(1)).alias("patrons")).where(F.col("patrons") >= 2)


def constituent_type_counts(typed: DataFrame, lifetime: DataFrame) -> DataFrame:
    donors = lifetime.select("patron_id", F.lit(True).alias("_donor"))
    return (
        typed.join(donors, "patron_id", "left")
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("records"), F.count("_donor").alias("donors"))
    )


def tag_giving(tag_rows: DataFrame, lifetime: DataFrame) -> DataFrame:
    pairs = tag_rows.select("row_seq", "patron_id", "tag").dropDuplicates(["row_seq", "tag"])
    return (
        pairs.join(lifetime.select("patron_id", "lifetime"), "patron_id", "left")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lifetime").alias("donor_records"),
            exact_sum(F.col("lifetime")).alias("giving"),
        )
    )


def tag_cooccurrence(canonical: DataFrame) -> DataFrame:
    """Pairs of distinct tags on the same record, counted over records.

    Pairs are formed inside each record's own (bounded) tag list with array
    functions; records are never paired with each other.
    """
    tagsets = canonical.where(F.col("tags").isNotNull()).select(
        F.array_sort(F.array_distinct(F.split(F.col("tags"), ", "))).alias("t")
    )
    pairs = F.flatten(
        F.transform(
            F.col("t"),
            lambda x, i: F.transform(
                F.slice(F.col("t"), i + 2, F.greatest(F.size(F.col("t")) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )
    return (
        tagsets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def giving_subtotals(paid: DataFrame) -> DataFrame:
    """Lines, total and donors by each choice of campaign, payment method and year.

    by_campaign, by_method and by_year tell whether a row is grouped by the column, so a
    missing value is told apart from a subtotal. All choices come from one
    table that holds a row for each donor and finest group. A donor is counted in the first
    of their rows that belongs to a group, so only sums are copied for the choices.
    """
    ways = {"campaign": "by_campaign", "payment_method": "by_method", "year": "by_year"}
    rows = (
        paid.withColumn("year", F.year("gift_date"))
        .groupBy(*ways, "patron_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total"))
    )
    columns, donors = [*ways], {}
    for turn in range(3):  # whatever columns are chosen, one of these orders starts with them
        order = columns[turn:] + columns[:turn]
        of_donor = Window.partitionBy("patron_id").orderBy(*order)
        first = F.row_number().over(of_donor) == 1
        firsts = {(): first}
        for n, column in enumerate(order, 1):
            first = first | ~F.col(column).eqNullSafe(F.lag(column).over(of_donor))
            firsts[tuple(sorted(order[:n]))] = first
        donors |= {chosen: "_".join(["donors", *chosen]) for chosen in firsts}
        rows = rows.withColumns({donors[chosen]: first for chosen, first in firsts.items()})
    sums = rows.groupBy(*ways).agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total"),
        *[F.count_if(F.col(name) & _has_donor()).alias(name) for name in donors.values()],
    )
    choices = F.array(*[
        F.struct(*[F.lit(column in chosen).alias(flag) for column, flag in ways.items()], F.col(name).alias("donors"))
        for chosen, name in donors.items()
    ])
    groups = sums.select(*ways, "lines", "total", F.inline(choices)).select(
        *ways.values(), *[F.when(F.col(flag), F.col(column)).alias(column) for column, flag in ways.items()], "lines", "total", "donors"
    )
    return groups.groupBy(*ways.values(), *ways).agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("total"),
        F.sum("donors").alias("donors"),
    )
