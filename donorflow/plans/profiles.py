"""The profile table: one cleaned, enriched row per constituent record.

All per-patron inputs (first two valid addresses, giving summary) are
reduced to one row per patron before they meet the records, so every join
here is a many-to-one equi-join on patron_id and no record is multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.functions import parse_entry_date, render_timestamp
from donorflow.operators import cleaning, contacts, giving, tags
from donorflow.settings import DEFAULT_RULES, Rules
from donorflow.sources.tables import DonorTables

PROFILE_COLUMNS = (
    "row_seq",
    "patron_id",
    "type",
    "first_name",
    "last_name",
    "company",
    "created_at",
    "email1",
    "email2",
    "title",
    "tags",
    "background_info",
    "lifetime_donations",
    "most_recent_donation_date",
    "most_recent_donation_amount",
)


MERGED_PROFILE_COLUMNS = (*PROFILE_COLUMNS[1:], "records")


def record_columns(created: Column, rules: Rules) -> list[Column]:
    """Profile columns that depend on one record alone; its raw tags are kept for the mapping."""
    return [
        cleaning.constituent_type(rules).alias("type"),
        "first_name",
        "last_name",
        "company",
        render_timestamp(created).alias("created_at"),
        F.col("salutation").alias("title"),
        "tags",
        cleaning.background_info().alias("background_info"),
    ]


def build_profiles(t: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profiles of every constituents row, duplicated ids included.

    Records without a patron id have no listed addresses and no gifts. They stay
    out of the joins, which would send them all to one task.
    """
    verdicts = contacts.domain_verdicts(t.domain_status)
    valid = contacts.valid_emails(contacts.flag_emails(t.emails, verdicts, rules))
    summary = giving.donation_summary(giving.paid(t.donations, rules))
    mapping = tags.load_tag_mapping(t.tag_mapping)

    created = parse_entry_date(F.col("date_entered"), rules.entry_date_layouts)
    records = t.constituents.select("row_seq", "patron_id", "primary_email", *record_columns(created, rules))
    records = tags.canonical_tags(records, mapping, rules)
    known = contacts.resolve_emails(records.where(F.col("patron_id").isNotNull()), valid, verdicts, rules)
    known = giving.attach_giving(known, summary)
    unknown = contacts.keep_own_address(records.where(F.col("patron_id").isNull()), verdicts, rules)
    return known.unionByName(unknown, allowMissingColumns=True).select(*PROFILE_COLUMNS)


def merge_fields(constituents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One record per non-null patron id: (patron_id, records, created and the merged fields).

    Each field takes its first value in file order, and a marital status of
    'Unknown' counts as none. created is the earliest readable entry date.
    """
    known = constituents.where(F.col("patron_id").isNotNull()).withColumn(
        "marital_status", F.nullif("marital_status", F.lit("Unknown"))
    )

    def first_value(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("row_seq"))).alias(name)

    fields = ("first_name", "last_name", "company", "salutation", "job_title", "marital_status")
    return known.groupBy("patron_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(parse_entry_date(F.col("date_entered"), rules.entry_date_layouts)).alias("created"),
        *[first_value(name) for name in fields],
    )


def merge_records(constituents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The merged fields and tags of each non-null patron id.

    tags holds every different tag of all records, so an id with very many records
    still gives a list no longer than the vocabulary.
    """
    known = constituents.where(F.col("patron_id").isNotNull())
    pieces = known.select("patron_id", F.explode(tags.tag_pieces(F.col("tags"))).alias("piece")).distinct()
    lists = pieces.groupBy("patron_id").agg(F.array_join(F.collect_list("piece"), ",").alias("tags"))
    return merge_fields(constituents, rules).join(lists, "patron_id", "left")


def with_merged_addresses(merged: DataFrame, t: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add email1 and email2 to merged records.

    email1 is the first valid primary address in file order, else the first
    valid listed one; email2 is the first valid listed address that differs from it.
    """
    verdicts = contacts.domain_verdicts(t.domain_status)
    valid = contacts.valid_emails(contacts.flag_emails(t.emails, verdicts, rules))
    own = contacts.flag_primary(t.constituents.where(F.col("patron_id").isNotNull()), verdicts, rules)
    own = own.where("primary_valid").groupBy("patron_id").agg(F.min_by("primary_email", "row_seq").alias("own_email"))
    return (
        merged.join(own, "patron_id", "left")
        .join(contacts.first_two_addresses(valid), "patron_id", "left")
        .withColumn("email1", F.coalesce("own_email", "first_email"))
        .withColumn("email2", F.when(F.col("email1") != F.col("first_email"), F.col("first_email")).otherwise(F.col("second_email")))
    )


def contact_details(t: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Names and address of every patron id, as in its merged profile."""
    merged = merge_fields(t.constituents, rules).select("patron_id", "first_name", "last_name", "company")
    return with_merged_addresses(merged, t, rules).select(*merged.columns, F.col("email1").alias("email"))


def build_merged_profiles(t: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One profile per patron id, from all of its records together."""
    summary = giving.donation_summary(giving.paid(t.donations, rules))
    records = merge_records(t.constituents, rules).select(
        F.col("patron_id").alias("row_seq"), "patron_id", "records", *record_columns(F.col("created"), rules)
    )
    records = tags.canonical_tags(records, tags.load_tag_mapping(t.tag_mapping), rules)
    return giving.attach_giving(with_merged_addresses(records, t, rules), summary).select(*MERGED_PROFILE_COLUMNS)


def tag_counts(profiles: DataFrame) -> DataFrame:
    return tags.count_tags(profiles)
