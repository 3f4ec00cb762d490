"""Data-quality findings of the migration and the validation gate.

Each table is read once for all of its row rules: every row yields the
array of findings whose condition it meets, and the array is exploded, so
adding a rule never adds a scan. The issues table is the union of these
per-table passes with the grouped duplicate-id count; findings are computed
where the data lives and nothing is collected. The gate reduces the fatal
rules to four counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.operators.contacts import flag_emails, flag_primary
from donorflow.functions import parse_entry_date
from donorflow.sources.tables import DONOR_EXPORTS, header_problems
from donorflow.settings import DEFAULT_RULES, Rules

ISSUE_SCHEMA = "source string, rule string, severity string, patron_id bigint, value string"
HEADER_SCHEMA = "source string, column_name string, problem string"


def _issue(df: DataFrame, source: str, rule: str, severity: str, patron_id, value) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        (patron_id if patron_id is not None else F.lit(None)).cast("bigint").alias("patron_id"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )


def _row_findings(df: DataFrame, source: str, checks: list[tuple[str, str, Column, Column | None]]) -> DataFrame:
    """One pass over df: a finding for each (rule, severity, condition, value) whose condition is true."""
    found = F.array(
        *[
            F.when(
                condition,
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(severity).alias("severity"),
                    (value if value is not None else F.lit(None)).cast("string").alias("value"),
                ),
            )
            for rule, severity, condition, value in checks
        ]
    )
    return df.select(
        F.col("patron_id").cast("bigint").alias("patron_id"), F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")
    ).select(F.lit(source).alias("source"), "f.rule", "f.severity", "patron_id", "f.value")


def check_headers(spark: SparkSession, columns_by_source: dict[str, list[str]]) -> DataFrame:
    """One row per expected column missing or unexpected column present."""
    rows = [p for source in DONOR_EXPORTS for p in header_problems(source, columns_by_source[source])]
    return spark.createDataFrame(rows, HEADER_SCHEMA)


def header_issues(spark: SparkSession, columns_by_source: dict[str, list[str]], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The header findings as issues. With a missing column they are the only ones, since the rest can't be read."""
    found = check_headers(spark, columns_by_source)
    return found.select(
        "source",
        F.lit("header_mismatch").alias("rule"),
        F.lit(rules.severity("header_mismatch")).alias("severity"),
        F.lit(None).cast("bigint").alias("patron_id"),
        F.col("column_name").alias("value"),
    )


def malformed_amounts(donations: DataFrame) -> DataFrame:
    """Lines whose amount text is present but cannot be read as money."""
    return donations.where(F.col("amount_raw").isNotNull() & F.col("amount").isNull()).select(
        "row_seq", "patron_id", "amount_raw"
    )


def non_positive_amounts(donations: DataFrame) -> DataFrame:
    """Lines with no amount or an amount of zero or less (kept, only reported)."""
    return donations.where(F.col("amount_raw").isNull() | (F.col("amount") <= 0)).select(
        "row_seq", "patron_id", "amount_raw", "amount"
    )


def duplicate_ids(constituents: DataFrame) -> DataFrame:
    """Non-null patron ids on two or more records, with their record count."""
    return (
        constituents.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def issues(
    spark: SparkSession,
    columns_by_source: dict[str, list[str]],
    constituents: DataFrame,
    emails: DataFrame,
    donations: DataFrame,
    tag_mapping: DataFrame,
    verdicts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Every finding as (source, rule, severity, patron_id, value)."""
    headers = header_issues(spark, columns_by_source, rules)
    flagged = flag_emails(emails, verdicts, rules)
    records = flag_primary(constituents, verdicts, rules).withColumn(
        "created_at", parse_entry_date(F.col("date_entered"), rules.entry_date_layouts)
    )
    c = F.col
    parts = [
        headers,
        _row_findings(
            donations,
            "donations",
            [
                ("amount_malformed", rules.severity("amount_malformed"), c("amount_raw").isNotNull() & c("amount").isNull(), c("amount_raw")),
                ("amount_non_positive", rules.severity("amount_non_positive"), c("amount_raw").isNull() | (c("amount") <= 0), c("amount_raw")),
                ("date_unparseable", rules.severity("date_unparseable"), c("donation_date").isNotNull() & c("gift_date").isNull(), c("donation_date")),
            ],
        ),
        _issue(duplicate_ids(constituents), "constituents", "duplicate_patron_id", rules.severity("duplicate_patron_id"), F.col("patron_id"), F.col("rows")),
        _issue(
            tag_mapping.limit(1).groupBy().count().where(F.col("count") == 0),
            "tag_mapping",
            "tag_mapping_unavailable",
            rules.severity("tag_mapping_unavailable"),
            None,
            None,
        ),
        _row_findings(
            flagged, "emails", [("email_invalid", rules.severity("email_invalid"), ~(c("well_formed") & c("deliverable")), c("email"))]
        ),
        _row_findings(
            records,
            "constituents",
            [
                ("primary_email_missing", rules.severity("primary_email_missing"), c("primary_email").isNull(), None),
                ("primary_email_invalid", rules.severity("primary_email_invalid"), c("primary_email").isNotNull() & ~c("primary_valid"), c("primary_email")),
                ("date_unparseable", rules.severity("date_unparseable"), c("date_entered").isNotNull() & c("created_at").isNull(), c("date_entered")),
            ],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(
    spark: SparkSession, columns_by_source: dict[str, list[str]], constituents: DataFrame, donations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The four gate checks with their finding counts and verdicts.

    Both amount rules come from one pass over the donations; duplicate ids
    from one grouped count over the constituents.
    """
    header_findings = sum(len(header_problems(s, columns_by_source[s])) for s in DONOR_EXPORTS)
    amounts = donations.agg(
        F.count_if(F.col("amount_raw").isNotNull() & F.col("amount").isNull()).alias("amount_malformed"),
        F.count_if(F.col("amount_raw").isNull() | (F.col("amount") <= 0)).alias("amount_non_positive"),
    )
    dups = duplicate_ids(constituents).agg(F.count(F.lit(1)).alias("duplicate_patron_id"))
    counts = amounts.unionByName(dups, allowMissingColumns=True)
    totals = counts.agg(
        F.lit(header_findings).cast("bigint").alias("header_mismatch"),
        F.max("amount_malformed").alias("amount_malformed"),
        F.max("duplicate_patron_id").alias("duplicate_patron_id"),
        F.max("amount_non_positive").alias("amount_non_positive"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(rules.severity(rule)).alias("severity"), F.coalesce(F.col(rule), F.lit(0)).cast("bigint").alias("findings"))
                for rule in ("header_mismatch", "amount_malformed", "duplicate_patron_id", "amount_non_positive")
            ]
        )
    )
    return totals.select(rows.alias("r")).select(
        "r.rule", "r.severity", "r.findings", ((F.col("r.findings") == 0) | (F.col("r.severity") == "warning")).alias("passed")
    )
