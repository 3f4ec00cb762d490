"""Readers for the donor exports and their two lookups.

Every reader binds columns by name, never by position, checks the expected
column set, casts to a fixed schema and turns missing-value tokens into
nulls. Only the selected columns are read, so Parquet scans prune the rest.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.functions import null_if_token, parse_amount, parse_gift_date
from donorflow.settings import DEFAULT_RULES, Rules

# Expected columns of each export, in output order, with their types.
CONSTITUENT_COLUMNS = (
    ("row_seq", "bigint"),
    ("patron_id", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("date_entered", "string"),
    ("primary_email", "string"),
    ("company", "string"),
    ("salutation", "string"),
    ("job_title", "string"),
    ("tags", "string"),
    ("marital_status", "string"),
)
EMAIL_COLUMNS = (("row_seq", "bigint"), ("patron_id", "bigint"), ("email", "string"))
DONATION_COLUMNS = (
    ("row_seq", "bigint"),
    ("patron_id", "bigint"),
    ("amount_raw", "string"),
    ("donation_date", "string"),
    ("payment_method", "string"),
    ("campaign", "string"),
    ("status", "string"),
    ("received_at", "timestamp_ntz"),
)
TAG_MAPPING_COLUMNS = (("row_seq", "bigint"), ("name", "string"), ("mapped_name", "string"))
DOMAIN_STATUS_COLUMNS = (("domain", "string"), ("deliverable", "boolean"))

EXPECTED_COLUMNS = {
    "constituents": CONSTITUENT_COLUMNS,
    "emails": EMAIL_COLUMNS,
    "donations": DONATION_COLUMNS,
    "tag_mapping": TAG_MAPPING_COLUMNS,
    "domain_status": DOMAIN_STATUS_COLUMNS,
}
DONOR_EXPORTS = ("constituents", "emails", "donations")


class HeaderMismatch(ValueError):
    """An export does not have exactly its expected columns."""

    def __init__(self, source: str, missing: list[str], extra: list[str]):
        self.source, self.missing, self.extra = source, missing, extra
        super().__init__(f"header_mismatch in {source}: missing {missing}, unexpected {extra}")


def has_missing_columns(columns_by_source: dict[str, list[str]]) -> bool:
    """Whether an export lacks a column, so that it can't be read."""
    return any(p[2] == "missing" for source, columns in columns_by_source.items() for p in header_problems(source, columns))


def header_problems(source: str, columns: list[str]) -> list[tuple[str, str, str]]:
    """(source, column, 'missing' | 'extra') for each mismatch, case-sensitive, any order."""
    expected = [c for c, _ in EXPECTED_COLUMNS[source]]
    present = set(columns)
    missing = [(source, c, "missing") for c in expected if c not in present]
    extra = [(source, c, "extra") for c in columns if c not in set(expected)]
    return missing + extra


def bind(df: DataFrame, source: str, strict: bool = True) -> DataFrame:
    """Select the expected columns by name with their fixed types.

    With strict=True a missing column raises HeaderMismatch; extra columns are
    reported by check_headers but do not stop a read.
    """
    problems = header_problems(source, df.columns)
    missing = [c for _, c, p in problems if p == "missing"]
    if missing and strict:
        raise HeaderMismatch(source, missing, [c for _, c, p in problems if p == "extra"])
    cols = []
    for name, dtype in EXPECTED_COLUMNS[source]:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def null_tokens(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace missing-value tokens by null in every string column."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(
        *[
            null_if_token(F.col(c), rules.missing_value_tokens).alias(c) if c in string_cols else F.col(c)
            for c in df.columns
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, with whatever columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_constituents(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return null_tokens(bind(raw, "constituents"), rules)


def scan_emails(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return null_tokens(bind(raw, "emails"), rules)


def type_donations(df: DataFrame) -> DataFrame:
    """Add the typed amount and gift date next to the raw text."""
    return df.select(
        "row_seq",
        "patron_id",
        "amount_raw",
        parse_amount(F.col("amount_raw")).alias("amount"),
        "donation_date",
        parse_gift_date(F.col("donation_date")).alias("gift_date"),
        "payment_method",
        "campaign",
        "status",
        "received_at",
    )


def scan_donations(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return type_donations(null_tokens(bind(raw, "donations"), rules))


def scan_tag_mapping(raw: DataFrame) -> DataFrame:
    return bind(raw, "tag_mapping")


def scan_domain_status(raw: DataFrame) -> DataFrame:
    return bind(raw, "domain_status")


@dataclass(frozen=True)
class DonorTables:
    """The scanned exports and lookups of one migration run."""

    constituents: DataFrame
    emails: DataFrame
    donations: DataFrame
    tag_mapping: DataFrame
    domain_status: DataFrame


def read_donor_tables(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DonorTables:
    """Scan the five Parquet tables of a donor export folder."""
    return DonorTables(
        constituents=scan_constituents(read_raw(spark, data_dir, "constituents"), rules),
        emails=scan_emails(read_raw(spark, data_dir, "emails"), rules),
        donations=scan_donations(read_raw(spark, data_dir, "donations"), rules),
        tag_mapping=scan_tag_mapping(read_raw(spark, data_dir, "tag_mapping")),
        domain_status=scan_domain_status(read_raw(spark, data_dir, "domain_status")),
    )


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table as the next export has it: lines named by a change are replaced, removed or added.

    The next export has the columns of its changes; where the table lacks one, unchanged lines have no value.
    """
    kept = table.join(changes.select("row_seq"), "row_seq", "left_anti")
    changed = changes.where(~F.coalesce("removed", F.lit(False))).drop("removed")
    return kept.unionByName(changed, allowMissingColumns=True).select(changed.columns)


#: The table that holds what the next export changes in each export.
CHANGES = {"constituents": "constituent_changes", "emails": "email_changes", "donations": "donation_changes"}


def next_columns(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """The columns that each export has next time."""
    return {name: [c for c in read_raw(spark, data_dir, changes).columns if c != "removed"] for name, changes in CHANGES.items()}


def read_next_export(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DonorTables:
    """Like read_donor_tables, with the changes of the next export applied."""

    def changed(name: str) -> DataFrame:
        return with_changes(read_raw(spark, data_dir, name), read_raw(spark, data_dir, CHANGES[name]))

    return DonorTables(
        tag_mapping=scan_tag_mapping(read_raw(spark, data_dir, "tag_mapping")),
        domain_status=scan_domain_status(read_raw(spark, data_dir, "domain_status")),
        constituents=scan_constituents(changed("constituents"), rules),
        emails=scan_emails(changed("emails"), rules),
        donations=scan_donations(changed("donations"), rules),
    )
