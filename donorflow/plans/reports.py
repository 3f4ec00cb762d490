"""Entry points of the giving and data-health reports, each reading a donor export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.operators import contacts, giving, quality, refunds, reports, summaries, tags
from donorflow.plans.core import _tables, canonical_tags, constituent_tags, paid_donations
from donorflow.session import stored
from donorflow.settings import DEFAULT_RULES
from donorflow.plans.sql_parts import CONSTITUENT_TEXT_COLUMNS, CONSTITUENT_TYPE, with_cleaned
from donorflow.operators import cleaning


def giving_by_campaign_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid lines, total and distinct donors per campaign and year."""
    return reports.giving_by_campaign_year(paid_donations(spark, data_dir))


GIVING_BY_CAMPAIGN_YEAR_SQL = with_cleaned(
    "SELECT campaign, year(gift_date)::INT AS year, count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total, "
    "count(DISTINCT patron_id) AS donors FROM paid WHERE gift_date IS NOT NULL GROUP BY 1, 2"
)


def monthly_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid giving per calendar month of the gift date."""
    return reports.monthly_giving(paid_donations(spark, data_dir))


MONTHLY_GIVING_SQL = with_cleaned(
    "SELECT date_trunc('month', gift_date)::DATE AS month, count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total, "
    "count(DISTINCT patron_id) AS donors FROM paid WHERE gift_date IS NOT NULL GROUP BY 1"
)


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors per year and how many gave again the next year."""
    return reports.donor_retention(paid_donations(spark, data_dir))


DONOR_RETENTION_SQL = with_cleaned(
    """SELECT a.year, count(*) AS donors, count(b.patron_id) AS retained, count(b.patron_id)::DOUBLE / count(*) AS rate
FROM dy a LEFT JOIN dy b ON a.patron_id = b.patron_id AND b.year = a.year + 1
WHERE a.year < (SELECT max(year) FROM dy) GROUP BY a.year""",
    """dy AS (SELECT DISTINCT patron_id, year(gift_date)::INT AS year FROM paid
    WHERE patron_id IS NOT NULL AND gift_date IS NOT NULL)""",
)


def new_donors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors by year of first gift and their giving in that year."""
    return reports.new_donors_by_year(paid_donations(spark, data_dir))


NEW_DONORS_BY_YEAR_SQL = with_cleaned(
    """SELECT f.year, count(DISTINCT f.patron_id) AS new_donors, coalesce(sum(x.amount), 0)::DECIMAL(28,2) AS first_year_total
FROM firsts f LEFT JOIN dated x ON x.patron_id = f.patron_id AND year(x.gift_date) = f.year GROUP BY f.year""",
    """dated AS (SELECT * FROM paid WHERE patron_id IS NOT NULL AND gift_date IS NOT NULL),
firsts AS (SELECT patron_id, min(year(gift_date))::INT AS year FROM dated GROUP BY patron_id)""",
)


def lapsed_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors whose latest paid gift is more than a year old."""
    return reports.lapsed_donors(paid_donations(spark, data_dir))


LAPSED_DONORS_SQL = with_cleaned(
    """SELECT l.patron_id, l.last_gift, (a.as_of - l.last_gift)::INT AS days_since, life.lifetime
FROM lastg l, latest_day a, life WHERE life.patron_id = l.patron_id AND l.last_gift IS NOT NULL
AND (a.as_of - l.last_gift) > 365""",
    """latest_day AS (SELECT max(gift_date) AS as_of FROM paid),
lastg AS (SELECT patron_id, max(gift_date) AS last_gift FROM paid WHERE patron_id IS NOT NULL GROUP BY 1)""",
)


def top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest lifetime donors."""
    return reports.top_donors(giving.lifetime_donations(paid_donations(spark, data_dir)))


TOP_DONORS_SQL = with_cleaned(
    "SELECT rank::INT AS rank, patron_id, lifetime FROM (SELECT row_number() OVER (ORDER BY lifetime DESC, patron_id) AS rank, "
    "patron_id, lifetime FROM life) WHERE rank <= 100"
)


def donor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors and giving per lifetime band."""
    return reports.donor_tiers(giving.lifetime_donations(paid_donations(spark, data_dir)))


DONOR_TIERS_SQL = with_cleaned(
    """SELECT tier, count(*) AS donors, sum(lifetime)::DECIMAL(28,2) AS total FROM (
  SELECT lifetime, CASE WHEN lifetime < 100 THEN 'under_100' WHEN lifetime < 1000 THEN '100_to_999'
    WHEN lifetime < 10000 THEN '1000_to_9999' WHEN lifetime < 100000 THEN '10000_to_99999' ELSE '100000_plus' END AS tier
  FROM life) GROUP BY tier"""
)


def gift_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid lines and value per size of the single gift."""
    return reports.gift_size_bands(paid_donations(spark, data_dir))


GIFT_SIZE_BANDS_SQL = with_cleaned(
    """SELECT band, count(*) AS lines, sum(amount)::DECIMAL(28,2) AS total FROM (
  SELECT amount, CASE WHEN amount <= 0 THEN 'non_positive' WHEN amount < 100 THEN 'under_100'
    WHEN amount < 1000 THEN '100_to_999' WHEN amount < 10000 THEN '1000_to_9999' ELSE '10000_plus' END AS band
  FROM paid WHERE amount IS NOT NULL) GROUP BY band"""
)


def refund_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of settled lines refunded, per campaign."""
    return reports.refund_rate_by_campaign(_tables(spark, data_dir).donations, DEFAULT_RULES)


REFUND_RATE_BY_CAMPAIGN_SQL = with_cleaned(
    """SELECT campaign, paid, refunded, CASE WHEN paid + refunded > 0 THEN refunded::DOUBLE / (paid + refunded) END AS refund_rate
FROM (SELECT campaign, count(*) FILTER (WHERE status = 'Paid') AS paid,
             count(*) FILTER (WHERE status = 'Refunded') AS refunded FROM d GROUP BY campaign)"""
)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid giving per payment method and year."""
    return reports.payment_method_mix(paid_donations(spark, data_dir))


PAYMENT_METHOD_MIX_SQL = with_cleaned(
    "SELECT payment_method, year(gift_date)::INT AS year, count(*) AS lines, "
    "coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM paid WHERE gift_date IS NOT NULL GROUP BY 1, 2"
)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per donor."""
    return reports.rfm_segments(paid_donations(spark, data_dir))


RFM_SEGMENTS_SQL = with_cleaned(
    """SELECT patron_id, recency_days, frequency, monetary,
  (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n))::INT AS r_score,
  (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n))::INT AS f_score,
  (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n))::INT AS m_score
FROM sc""",
    """dn AS (SELECT patron_id, max(gift_date) AS last_gift, count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(28,2) AS monetary
       FROM paid WHERE patron_id IS NOT NULL GROUP BY 1 HAVING max(gift_date) IS NOT NULL),
ao AS (SELECT max(last_gift) AS as_of, count(*) AS n FROM dn),
sc AS (SELECT dn.*, (ao.as_of - dn.last_gift)::INT AS recency_days, ao.n FROM dn, ao)""",
)


def approx_campaign_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct donors per campaign and year."""
    return reports.approx_campaign_donors(paid_donations(spark, data_dir))


def gift_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of paid amounts per campaign."""
    return reports.gift_amount_quantiles(paid_donations(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent canonical tags."""
    return reports.top_tags(constituent_tags(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and amounts per raw status text."""
    return reports.status_breakdown(_tables(spark, data_dir).donations, DEFAULT_RULES)


STATUS_BREAKDOWN_SQL = with_cleaned(
    "SELECT status, count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_total, "
    "coalesce(status = 'Paid', false) AS counted FROM d GROUP BY status"
)


def gifts_per_donor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many donors made 1, 2, 3, ... paid lines."""
    return reports.gifts_per_donor_histogram(paid_donations(spark, data_dir))


GIFTS_PER_DONOR_HISTOGRAM_SQL = with_cleaned(
    "SELECT paid_lines AS gifts, count(*) AS donors FROM life GROUP BY paid_lines"
)


def campaign_donor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest donors of each campaign."""
    return reports.campaign_donor_rank(paid_donations(spark, data_dir))


CAMPAIGN_DONOR_RANK_SQL = with_cleaned(
    """SELECT campaign, rank::INT AS rank, patron_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY total DESC, patron_id) AS rank FROM pc) WHERE rank <= 10""",
    """pc AS (SELECT campaign, patron_id, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM paid
       WHERE campaign IS NOT NULL AND patron_id IS NOT NULL GROUP BY 1, 2)""",
)


def yoy_donor_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's yearly giving next to the year before."""
    return reports.yoy_donor_change(paid_donations(spark, data_dir))


YOY_DONOR_CHANGE_SQL = with_cleaned(
    """SELECT k.patron_id, k.year, coalesce(a.total, 0)::DECIMAL(28,2) AS total, coalesce(b.total, 0)::DECIMAL(28,2) AS previous,
       (coalesce(a.total, 0) - coalesce(b.total, 0))::DECIMAL(29,2) AS change
FROM keys k LEFT JOIN py a ON a.patron_id = k.patron_id AND a.year = k.year
LEFT JOIN py b ON b.patron_id = k.patron_id AND b.year = k.year - 1
WHERE k.year <= (SELECT max(year) FROM py)""",
    """py AS (SELECT patron_id, year(gift_date)::INT AS year, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM paid
       WHERE patron_id IS NOT NULL AND gift_date IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT patron_id, year FROM py UNION SELECT patron_id, year + 1 FROM py)""",
)


def _paid_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_lines(giving.paid(_tables(spark, data_dir).donations, DEFAULT_RULES))


def donor_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paid line with the donor's cumulative giving up to it."""
    return reports.donor_running_totals(_paid_distinct(spark, data_dir))


DONOR_RUNNING_TOTALS_SQL = with_cleaned(
    """SELECT row_seq, patron_id, gift_date, amount,
       row_number() OVER (PARTITION BY patron_id ORDER BY gift_date, row_seq) AS gift_no,
       sum(amount) OVER (PARTITION BY patron_id ORDER BY gift_date, row_seq ROWS UNBOUNDED PRECEDING)::DECIMAL(28,2) AS running_total
FROM dl""",
    """dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_seq) AS k FROM paid) WHERE k = 1
       AND patron_id IS NOT NULL AND gift_date IS NOT NULL AND amount IS NOT NULL)""",
)


def rolling_12_month_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per donor and month, giving over that month and the eleven before."""
    return reports.rolling_12_month_giving(paid_donations(spark, data_dir))


ROLLING_12_MONTH_GIVING_SQL = with_cleaned(
    """SELECT a.patron_id, a.month, a.month_total, sum(b.month_total)::DECIMAL(28,2) AS rolling_total
FROM pm a JOIN pm b ON a.patron_id = b.patron_id AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month
GROUP BY a.patron_id, a.month, a.month_total""",
    """pm AS (SELECT patron_id, date_trunc('month', gift_date)::DATE AS month, coalesce(sum(amount), 0)::DECIMAL(28,2) AS month_total
       FROM paid WHERE patron_id IS NOT NULL AND gift_date IS NOT NULL GROUP BY 1, 2)""",
)


def giving_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Giving episodes per donor separated by gaps of more than a year."""
    return reports.giving_episodes(_paid_distinct(spark, data_dir))


GIVING_EPISODES_SQL = with_cleaned(
    """SELECT patron_id, episode, min(gift_date) AS first_gift, max(gift_date) AS last_gift, count(*) AS lines,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM ep GROUP BY patron_id, episode""",
    """dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_seq) AS k FROM paid) WHERE k = 1
       AND patron_id IS NOT NULL AND gift_date IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(gift_date) OVER w IS NULL OR gift_date - lag(gift_date) OVER w > 365 THEN 1 ELSE 0 END AS s
      FROM dl WINDOW w AS (PARTITION BY patron_id ORDER BY gift_date, row_seq)),
ep AS (SELECT *, sum(s) OVER (PARTITION BY patron_id ORDER BY gift_date, row_seq ROWS UNBOUNDED PRECEDING)::INT AS episode FROM g)""",
)


def orphan_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift lines of ids that no constituent record has."""
    t = _tables(spark, data_dir)
    return reports.orphan_donations(t.donations, t.constituents, DEFAULT_RULES)


ORPHAN_DONATIONS_SQL = with_cleaned(
    """SELECT patron_id, count(*) AS lines, count(*) FILTER (WHERE status = 'Paid') AS paid_lines,
       coalesce(sum(amount) FILTER (WHERE status = 'Paid'), 0)::DECIMAL(28,2) AS paid_total
FROM d WHERE patron_id IS NOT NULL AND patron_id NOT IN (SELECT patron_id FROM c WHERE patron_id IS NOT NULL)
GROUP BY patron_id"""
)


def orphan_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed addresses of ids that no constituent record has."""
    t = _tables(spark, data_dir)
    return reports.orphan_emails(t.emails, t.constituents)


ORPHAN_EMAILS_SQL = with_cleaned(
    "SELECT row_seq, patron_id, email FROM e WHERE patron_id IS NOT NULL "
    "AND patron_id NOT IN (SELECT patron_id FROM c WHERE patron_id IS NOT NULL)"
)


def redelivered_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift lines delivered more than once."""
    return reports.redelivered_donations(_tables(spark, data_dir).donations)


REDELIVERED_DONATIONS_SQL = "SELECT row_seq, count(*) AS copies FROM donations GROUP BY row_seq HAVING count(*) > 1"


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that differ between the records of a duplicated id."""
    t = _tables(spark, data_dir)
    return reports.duplicate_id_conflicts(t.constituents, quality.duplicate_ids(t.constituents))


DUPLICATE_ID_CONFLICTS_SQL = with_cleaned(
    """SELECT patron_id, field, (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM lng GROUP BY patron_id, field HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1""",
    f"""dup AS (SELECT patron_id FROM c WHERE patron_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
lng AS (SELECT c.patron_id, f.field, f.value FROM c JOIN dup ON c.patron_id = dup.patron_id,
    LATERAL (VALUES {", ".join(f"('{x}', c.{x})" for x in CONSTITUENT_TEXT_COLUMNS)}) AS f(field, value))""",
)


def email_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses per mail domain and how many fail each check."""
    t = _tables(spark, data_dir)
    return reports.email_domain_report(t.emails, contacts.domain_verdicts(t.domain_status), DEFAULT_RULES)


EMAIL_DOMAIN_REPORT_SQL = with_cleaned(
    """SELECT domain, count(*) AS addresses, count(*) FILTER (WHERE NOT well_formed) AS malformed,
       count(*) FILTER (WHERE verdict = false) AS undeliverable, bool_or(verdict IS NOT NULL) AS listed
FROM er GROUP BY domain""",
    "er AS (SELECT ef.*, v.deliverable AS verdict FROM ef LEFT JOIN v ON ef.domain = v.domain WHERE ef.email IS NOT NULL)",
)


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    verdicts = contacts.domain_verdicts(t.domain_status)
    valid = contacts.valid_emails(contacts.flag_emails(t.emails, verdicts, DEFAULT_RULES))
    return reports.held_addresses(t.constituents, valid, verdicts, DEFAULT_RULES)


def shared_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid addresses held by more than one patron id."""
    return reports.shared_email_addresses(_held(spark, data_dir))


SHARED_EMAIL_ADDRESSES_SQL = with_cleaned(
    "SELECT address, count(DISTINCT patron_id) AS patrons FROM held GROUP BY address HAVING count(DISTINCT patron_id) >= 2",
    """held AS (SELECT lower(email) AS address, patron_id FROM ve WHERE patron_id IS NOT NULL
  UNION SELECT lower(primary_email), patron_id FROM pv WHERE primary_valid AND patron_id IS NOT NULL)""",
)


def constituent_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per type, with and without giving."""
    t = _tables(spark, data_dir)
    typed = t.constituents.select("patron_id", cleaning.constituent_type(DEFAULT_RULES).alias("type"))
    return reports.constituent_type_counts(typed, giving.lifetime_donations(giving.paid(t.donations, DEFAULT_RULES)))


CONSTITUENT_TYPE_COUNTS_SQL = with_cleaned(
    """SELECT type, count(*) AS records, count(life.patron_id) AS donors FROM ty LEFT JOIN life ON ty.patron_id = life.patron_id
GROUP BY type""",
    f"ty AS (SELECT c.patron_id, {CONSTITUENT_TYPE} AS type FROM c)",
)


def tag_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per mapped tag and what their patrons have given."""
    t = _tables(spark, data_dir)
    lifetime = giving.lifetime_donations(giving.paid(t.donations, DEFAULT_RULES))
    return reports.tag_giving(tags.explode_tags(canonical_tags(spark, data_dir)), lifetime)


TAG_GIVING_SQL = with_cleaned(
    """SELECT tr.tag, count(*) AS records, count(life.patron_id) AS donor_records,
       coalesce(sum(life.lifetime), 0)::DECIMAL(28,2) AS giving
FROM tr LEFT JOIN life ON tr.patron_id = life.patron_id GROUP BY tr.tag""",
    "tr AS (SELECT DISTINCT row_seq, patron_id, tag FROM tagrows)",
)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two mapped tags share a record."""
    return reports.tag_cooccurrence(canonical_tags(spark, data_dir))


TAG_COOCCURRENCE_SQL = with_cleaned(
    """SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS records FROM tr a JOIN tr b ON a.row_seq = b.row_seq AND a.tag < b.tag
GROUP BY 1, 2""",
    "tr AS (SELECT DISTINCT row_seq, tag FROM tagrows)",
)


def households_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households: constituent ids connected through shared valid addresses."""
    from donorflow.operators.households import connected_ids

    t = _tables(spark, data_dir)
    nodes = t.constituents.where(t.constituents.patron_id.isNotNull()).select("patron_id").distinct()
    held = _held(spark, data_dir).join(nodes, "patron_id", "left_semi")
    return connected_ids(nodes, held)


def household_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, lifetime paid giving and latest gift of every household."""
    from donorflow.operators.households import household_totals

    members = households_by_email(spark, data_dir)
    sizes = members.select("household_id", "size").distinct()
    given = household_totals(members, paid_donations(spark, data_dir))
    return sizes.join(given, "household_id", "left").select(
        "household_id", "size", "lifetime", F.col("latest.patron_id").alias("latest_patron_id"),
        F.col("latest.gift_date").alias("latest_gift_date"), F.col("latest.amount").alias("latest_amount"),
    )


def donor_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each past donor was to give in the latest year, and whether it happened."""
    from donorflow.operators.forecast import return_forecast

    return return_forecast(paid_donations(spark, data_dir))


def fuzzy_duplicate_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of different ids that sound alike and share an address or an entry day."""
    from donorflow.operators.matching import fuzzy_duplicates

    t = _tables(spark, data_dir)
    return fuzzy_duplicates(t.constituents, t.emails)


def late_donation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gift lines that reached the export more than 30 days after the gift day."""
    from donorflow.streaming.gifts import late_lines

    return late_lines(_tables(spark, data_dir).donations)


LATE_DONATION_LINES_SQL = with_cleaned(
    "SELECT row_seq, patron_id, gift_date, received_at, floor(late_s / 86400)::INT AS days_late FROM lt WHERE late_s > 30 * 86400",
    """dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_seq) AS k FROM d) WHERE k = 1 AND gift_date IS NOT NULL),
lt AS (SELECT *, epoch(received_at) - epoch((gift_date + 1)::TIMESTAMP) AS late_s FROM dl)""",
)


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paid gift that each refund returns."""
    return refunds.refund_matches(_tables(spark, data_dir).donations)


def giving_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid giving by campaign, payment method and year, with all subtotals."""
    return reports.giving_subtotals(paid_donations(spark, data_dir))


GIVING_SUBTOTALS_SQL = with_cleaned(
    """SELECT grouping(campaign) = 0 AS by_campaign, grouping(payment_method) = 0 AS by_method, grouping(year) = 0 AS by_year,
  campaign, payment_method, year, count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total, count(DISTINCT patron_id) AS donors
FROM (SELECT *, year(gift_date)::INT AS year FROM paid) GROUP BY CUBE (campaign, payment_method, year)"""
)


def campaign_donor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of donors that each two campaigns share."""
    return summaries.shared_donors(stored(summaries.donor_summaries(paid_donations(spark, data_dir)), "campaign-donors"))


def gift_quantiles_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical gifts of every campaign by year, quarter and over all time, from monthly summaries."""
    months = stored(summaries.amount_summaries(paid_donations(spark, data_dir)), "campaign-amounts")
    return summaries.period_quantiles(months)
