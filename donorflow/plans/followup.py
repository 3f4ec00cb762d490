"""Jobs that follow a migration: giving statements and their corrections, appeals, and the account of every gift line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.functions import exact_sum
from donorflow.functions.money import TOTAL_TYPE
from donorflow.operators import giving, households, reports, statements
from donorflow.plans.profiles import build_profiles, contact_details
from donorflow.plans.reports import households_by_email
from donorflow.plans.sql_parts import with_cleaned
from donorflow.session import new_work_dir, stored
from donorflow.settings import DEFAULT_RULES, Rules
from donorflow.sources.csv import publish_csv, read_published
from donorflow.sources.tables import DonorTables, read_donor_tables, read_next_export


def judged_lines(t: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every distinct paid line, with the reason why it is on no statement, if any."""
    return statements.judge_lines(reports.distinct_lines(giving.paid(t.donations, rules)), t.constituents)


def issue_statements(t: DonorTables, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the statements, their numbered lines and the lines set aside; returns the statements.

    out_dir gets the folders statements and lines, both divided by year, and set_aside,
    which holds every other paid line with its reason. An existing folder is an error.
    The judged lines are written down first, as all three folders are made from them.
    """
    judged = stored(judged_lines(t, rules), "judged-lines")
    spark = judged.sparkSession
    issued = statements.statement_totals(judged).join(contact_details(t, rules), "patron_id", "left").select(
        "patron_id", "year", "first_name", "last_name", "company", "email", "lines", "total"
    )
    by_year = F.col("year")
    issued.hint("rebalance", by_year).write.partitionBy("year").parquet(f"{out_dir}/statements")
    statements.number_lines(judged).hint("rebalance", by_year).write.partitionBy("year").parquet(f"{out_dir}/lines")
    judged.where(F.col("reason").isNotNull()).drop("year").write.parquet(f"{out_dir}/set_aside")
    return spark.read.schema(issued.schema).parquet(f"{out_dir}/statements").select(*issued.columns)


def giving_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's yearly giving statement, addressed and with an exact total."""
    return issue_statements(read_donor_tables(spark, data_dir), new_work_dir(spark, "statements"))


STATED_LINES = """st AS (SELECT patron_id, year(gift_date)::INT AS year, amount
       FROM (SELECT *, row_number() OVER (PARTITION BY row_seq) AS k FROM paid)
       WHERE k = 1 AND gift_date IS NOT NULL AND amount > 0 AND patron_id IN (SELECT patron_id FROM c WHERE patron_id IS NOT NULL))"""

FIRST_FIELDS = ", ".join(
    f"(SELECT {name} FROM c x WHERE x.patron_id = s.patron_id AND {name} IS NOT NULL ORDER BY row_seq LIMIT 1) AS {name}"
    for name in ("first_name", "last_name", "company")
)

GIVING_STATEMENTS_SQL = with_cleaned(
    f"""SELECT patron_id, year, {FIRST_FIELDS},
       coalesce((SELECT primary_email FROM pv WHERE pv.patron_id = s.patron_id AND primary_valid ORDER BY row_seq LIMIT 1),
                (SELECT email FROM fv WHERE fv.patron_id = s.patron_id)) AS email, lines, total
FROM (SELECT patron_id, year, count(*) AS lines, sum(amount)::DECIMAL(28,2) AS total FROM st GROUP BY 1, 2) s""",
    STATED_LINES,
)


def statement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that the next export makes wrong: to be issued, replaced or withdrawn."""
    old, new = (statements.statement_totals(judged_lines(read(spark, data_dir))) for read in (read_donor_tables, read_next_export))
    return statements.corrections(old, new)


def household_joint_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each household member's gifts fall into a giving episode of another member."""
    members = stored(households_by_email(spark, data_dir), "households")
    paid = giving.paid(read_donor_tables(spark, data_dir).donations, DEFAULT_RULES)
    # Most patrons live alone; their gifts are left out before gifts are compared and put in order.
    lines = reports.distinct_lines(paid.join(members.where("size > 1"), "patron_id", "left_semi"))
    return households.joint_giving(members, lines, reports.giving_episodes(lines))


MAILING_LIST = (
    "household_id bigint, patron_id bigint, first_name string, last_name string, company string, email string, "
    "lifetime decimal(28,2), latest_gift_date date"
)


def appeal_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per household for an appeal, delivered as CSV: to the member who gave last, at a working address."""
    t = read_donor_tables(spark, data_dir)
    members = stored(households_by_email(spark, data_dir), "households")
    lines = giving.paid(t.donations)
    chosen = households.appeal_recipients(
        members, contact_details(t), giving.latest_donation(lines), households.household_totals(members, lines)
    )
    path = new_work_dir(spark, "appeal")
    publish_csv(chosen, path)
    columns = [column.strip().split() for column in MAILING_LIST.replace("28,2", "28;2").split(",")]
    delivered = read_published(spark, path, [name for name, _ in columns])
    return delivered.select(*[F.col(name).cast(kind.replace(";", ",")).alias(name) for name, kind in columns])


OUTCOMES = ("not_paid", "no_patron", "unknown_patron", "one_profile", "several_profiles")


def account_for_lines(t: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What became of every gift line in the profiles: lines, amounts, repeats and what the profiles add up, by outcome.

    Lines are added up for each patron before they meet the number of the patron's records,
    so a patron with very many lines is one row in the join.
    """
    copies = t.donations.groupBy("row_seq", "patron_id", "amount", giving.is_paid(rules).alias("paid")).agg(F.count(F.lit(1)).alias("n"))
    amount = F.col("amount")
    by_patron = copies.groupBy("patron_id", "paid").agg(
        F.sum("n").alias("lines"), exact_sum(amount * F.col("n")).alias("amount"),
        F.sum(F.col("n") - 1).alias("repeats"), exact_sum(amount * (F.col("n") - 1)).alias("repeats_amount"),
    )
    records = t.constituents.where(F.col("patron_id").isNotNull()).groupBy("patron_id").agg(F.count(F.lit(1)).alias("records"))
    outcome = (
        F.when(~F.col("paid"), "not_paid").when(F.col("patron_id").isNull(), "no_patron").when(F.col("records").isNull(), "unknown_patron")
        .when(F.col("records") == 1, "one_profile").otherwise("several_profiles")
    )
    shown = F.when(F.col("paid"), F.col("amount") * F.coalesce("records", F.lit(0)))
    found = by_patron.join(records, "patron_id", "left").groupBy(outcome.alias("outcome")).agg(
        F.sum("lines").alias("lines"), exact_sum(F.col("amount")).alias("amount"), F.sum("repeats").alias("repeats"),
        exact_sum(F.col("repeats_amount")).alias("repeats_amount"), exact_sum(shown).alias("in_profiles"),
    )
    every = t.donations.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    return every.join(F.broadcast(found), "outcome", "left").na.fill(0, ["lines", "repeats"]).select(
        "outcome", "lines", *[
            F.coalesce(F.col(name), F.lit(0)).cast("bigint" if name == "repeats" else TOTAL_TYPE).alias(name)
            for name in ("amount", "repeats", "repeats_amount", "in_profiles")
        ]
    )


def reconcile(account: DataFrame, profiles: DataFrame) -> DataFrame:
    """The account, checked against the lifetime totals that the profiles show; a difference is an error."""
    shown = F.translate("lifetime_donations", "$,", "").cast(TOTAL_TYPE)
    total = profiles.agg(exact_sum(shown)).first()[0]
    rows = account.collect()  # one for each outcome
    expected = sum(row.in_profiles for row in rows)
    if total != expected:
        raise ValueError(f"profiles show {total} of lifetime giving, but their gift lines add up to {expected}")
    return account.sparkSession.createDataFrame(rows, account.schema)


def migration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gift line after a migration: shown by one profile, by several or by none, and why."""
    t = read_donor_tables(spark, data_dir)
    return reconcile(account_for_lines(t), stored(build_profiles(t), "profiles"))


MIGRATION_RECONCILIATION_SQL = with_cleaned(
    """SELECT o.outcome, count(j.row_seq) AS lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount,
       count(*) FILTER (k > 1) AS repeats, coalesce(sum(amount) FILTER (k > 1), 0)::DECIMAL(28,2) AS repeats_amount,
       coalesce(sum(amount * records), 0)::DECIMAL(28,2) AS in_profiles
FROM (SELECT unnest(['not_paid', 'no_patron', 'unknown_patron', 'one_profile', 'several_profiles']) AS outcome) o
LEFT JOIN judged j ON o.outcome = j.outcome GROUP BY o.outcome""",
    """recs AS (SELECT patron_id, count(*) AS n FROM c GROUP BY 1),
judged AS (SELECT d.row_seq, d.amount, row_number() OVER (PARTITION BY d.row_seq) AS k,
                  CASE WHEN status IS DISTINCT FROM 'Paid' THEN 'not_paid' WHEN d.patron_id IS NULL THEN 'no_patron'
                       WHEN n IS NULL THEN 'unknown_patron' WHEN n = 1 THEN 'one_profile' ELSE 'several_profiles' END AS outcome,
                  CASE WHEN status = 'Paid' AND d.patron_id IS NOT NULL THEN coalesce(n, 0) ELSE 0 END AS records
           FROM d LEFT JOIN recs ON d.patron_id = recs.patron_id)""",
)
