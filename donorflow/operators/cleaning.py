"""Record-level cleaning: constituent type, entry dates and background text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.functions import entry_date_layout, parse_entry_date, render_timestamp
from donorflow.settings import DEFAULT_RULES, Rules


def constituent_type(rules: Rules = DEFAULT_RULES) -> Column:
    """'Person' with both names, 'Company' with a real company, else 'Unknown'.

    Any non-null name counts, even blank text. The company test is on the
    whole lower-cased value, untrimmed, against the non-company words.
    """
    return (
        F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull(), F.lit("Person"))
        .when(
            F.col("company").isNotNull() & ~F.lower(F.col("company")).isin(*rules.non_company_words),
            F.lit("Company"),
        )
        .otherwise(F.lit("Unknown"))
    )


def background_info() -> Column:
    """'Job Title: X; Marital Status: Y' with absent parts left out; '' when none.

    Status 'Unknown' (exact case) counts as absent. ';' and spaces are removed
    from both ends of the joined text.
    """
    job = F.when(F.col("job_title").isNotNull(), F.concat(F.lit("Job Title: "), F.col("job_title")))
    status = F.when(
        F.col("marital_status").isNotNull() & (F.col("marital_status") != F.lit("Unknown")),
        F.concat(F.lit("Marital Status: "), F.col("marital_status")),
    )
    return F.btrim(F.concat_ws("; ", job, status), F.lit("; "))


def normalize_dates(constituents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """row_seq, date_entered, created_at (timestamp) and created_text."""
    ts = parse_entry_date(F.col("date_entered"), rules.entry_date_layouts)
    return constituents.select("row_seq", "date_entered", ts.alias("created_at")).withColumn(
        "created_text", render_timestamp(F.col("created_at"))
    )


def date_layouts(constituents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many records use each entry-date layout, 'unparseable' or 'null'."""
    return (
        constituents.groupBy(entry_date_layout(F.col("date_entered"), rules.entry_date_layouts).alias("layout"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
