"""Incremental refresh of written profiles from a newer export.

Every patron gets a fingerprint of all inputs that shape its profile rows:
its constituent records, its listed addresses and its gift lines (order-free
sums of row hashes plus row counts). Only patrons whose fingerprint differs
between the two exports are rebuilt; the profiles of all others are copied
from the earlier output. When either lookup (tag mapping, domain verdicts)
changed, every profile may change and the refresh rebuilds everything.
Records with a null patron id depend only on their own row and are always
rebuilt (they cannot be matched across exports by id).

The result equals build_profiles of the newer export.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.plans.profiles import PROFILE_COLUMNS, build_profiles
from donorflow.settings import DEFAULT_RULES, Rules
from donorflow.session import checkpointed, new_work_dir
from donorflow.sources.tables import DonorTables, read_donor_tables, read_next_export

LOOKUPS = ("tag_mapping", "domain_status")


def _row_hash(df: DataFrame) -> Column:
    # A 64-bit row hash widened to decimal so that sums never overflow.
    # The hash skips nulls, so whether a column is null is hashed as well.
    return F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")


def fingerprints(t: DonorTables) -> DataFrame:
    """(patron_id, kind, n, h): one row per patron and export, and one with a null id per lookup."""
    parts = []
    for kind in ("constituents", "emails", "donations", "tag_mapping", "domain_status"):
        df = getattr(t, kind)
        figures = [F.count(F.lit(1)).alias("n"), F.sum(_row_hash(df)).alias("h")]
        if kind in LOOKUPS:
            summed = df.agg(*figures).withColumn("patron_id", F.lit(None).cast("bigint"))
        else:
            summed = df.where(F.col("patron_id").isNotNull()).groupBy("patron_id").agg(*figures)
        parts.append(summed.select("patron_id", F.lit(kind).alias("kind"), "n", "h"))
    return reduce(DataFrame.unionByName, parts)


def changed_patrons(old_prints: DataFrame, new_prints: DataFrame) -> DataFrame:
    """Ids whose inputs differ between the exports (present in either)."""
    a, b = (prints.where(~F.col("kind").isin(*LOOKUPS)) for prints in (old_prints, new_prints))
    joined = a.alias("a").join(b.alias("b"), ["patron_id", "kind"], "full")
    differs = ~(F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.h").eqNullSafe(F.col("b.h")))
    return joined.where(differs).select("patron_id").distinct()


def lookups_changed(old_prints: DataFrame, new_prints: DataFrame) -> bool:
    a, b = (sorted(prints.where(F.col("kind").isin(*LOOKUPS)).select("kind", "n", "h").collect()) for prints in (old_prints, new_prints))
    return a != b


def write_profiles(t: DonorTables, folder: str, rules: Rules = DEFAULT_RULES) -> None:
    """Write the profiles, and beside them the fingerprints that a later refresh compares."""
    build_profiles(t, rules).write.parquet(f"{folder}/profiles")
    fingerprints(t).write.parquet(f"{folder}/fingerprints")


def _restrict(t: DonorTables, ids: DataFrame) -> DonorTables:
    def only(df: DataFrame) -> DataFrame:
        return df.join(ids, "patron_id", "left_semi")

    return DonorTables(
        constituents=t.constituents.join(ids, "patron_id", "left_semi").unionByName(
            t.constituents.where(F.col("patron_id").isNull())
        ),
        emails=only(t.emails),
        donations=only(t.donations),
        tag_mapping=t.tag_mapping,
        domain_status=t.domain_status,
    )


def refresh_profiles(folder: str, new: DonorTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profiles of the newer export, rebuilding only patrons whose inputs changed since write_profiles."""
    spark = new.constituents.sparkSession
    old_prints, new_prints = spark.read.parquet(f"{folder}/fingerprints"), checkpointed(fingerprints(new))
    if lookups_changed(old_prints, new_prints):
        return build_profiles(new, rules)
    ids = changed_patrons(old_prints, new_prints)
    rebuilt = build_profiles(_restrict(new, ids), rules)
    written = spark.read.parquet(f"{folder}/profiles")
    kept = written.where(F.col("patron_id").isNotNull()).join(ids, "patron_id", "left_anti")
    return kept.select(*PROFILE_COLUMNS).unionByName(rebuilt.select(*PROFILE_COLUMNS))


def profiles_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the next export, refreshed from those written for the earlier one."""
    folder = new_work_dir(spark, "profiles")
    write_profiles(read_donor_tables(spark, data_dir), folder)
    return refresh_profiles(folder, read_next_export(spark, data_dir))


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile value that the next export changes: (row_seq, column_name, action, old_value, new_value)."""
    columns = [c for c in PROFILE_COLUMNS if c != "row_seq"]

    def as_text(t: DonorTables, name: str) -> DataFrame:
        values = F.array(*[F.col(c).cast("string") for c in columns])
        return build_profiles(t).select("row_seq", values.alias(name))

    old, new = as_text(read_donor_tables(spark, data_dir), "old"), as_text(read_next_export(spark, data_dir), "new")
    names = F.array(*[F.lit(c) for c in columns])
    action = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = old.join(new, "row_seq", "full").select("row_seq", action.alias("action"), "old", "new", F.posexplode(names).alias("place", "column_name"))
    return compared.select(
        "row_seq", "column_name", "action", F.get("old", "place").alias("old_value"), F.get("new", "place").alias("new_value")
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
