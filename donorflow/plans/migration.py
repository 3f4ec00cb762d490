"""The whole batch migration and the CSV exports.

run_migration reads the five tables by column name, builds the issues,
applies the validation gate and writes issues, and — only when no fatal
finding exists — profiles and tag counts. Each run writes into its own
folder and marks it committed last, so readers (latest_run) never see a
table from two runs or from a run that stopped half-way; a rerun simply
publishes a newer complete run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.operators import contacts, quality, tags
from donorflow.plans.profiles import PROFILE_COLUMNS, build_profiles
from donorflow.session import new_work_dir
from donorflow.settings import DEFAULT_RULES, Rules
from donorflow.sources import tables as src
from donorflow.sources.csv import new_version, publish_csv, read_published

COMMIT_MARKER = "_COMMITTED"
ISSUE_COLUMNS = ("source", "rule", "severity", "patron_id", "value")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _mark_committed(spark: SparkSession, run_dir: str) -> None:
    fs, p = _fs(spark, f"{run_dir}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest committed run under out_dir, if any."""
    fs, base = _fs(spark, f"{out_dir}/runs")
    if not fs.exists(base):
        return None
    runs = sorted(
        (s.getPath().toString() for s in fs.listStatus(base) if s.isDirectory()),
        reverse=True,
    )
    for run in runs:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run}/{COMMIT_MARKER}")
        if fs.exists(marker):
            return run
    return None


def run_migration(
    spark: SparkSession, data_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate, then write issues and (when nothing is fatal) profiles and tag counts.

    Returns (table, rows) for the three outputs; rows is 0 for a table that
    was not written.
    """
    columns = {name: src.read_raw(spark, data_dir, name).columns for name in src.DONOR_EXPORTS}
    run_dir = new_version(f"{out_dir}/runs")
    if src.has_missing_columns(columns):
        quality.header_issues(spark, columns, rules).write.parquet(f"{run_dir}/issues")
        _mark_committed(spark, run_dir)
        n = spark.read.parquet(f"{run_dir}/issues").count()
        return spark.createDataFrame([("profiles", 0), ("tag_counts", 0), ("issues", n)], "table string, rows bigint")

    t = src.read_donor_tables(spark, data_dir, rules)
    verdicts = contacts.domain_verdicts(t.domain_status)
    found = quality.issues(spark, columns, t.constituents, t.emails, t.donations, t.tag_mapping, verdicts, rules)
    found.write.mode("overwrite").parquet(f"{run_dir}/issues")
    written_issues = spark.read.parquet(f"{run_dir}/issues")
    # The gate: one small aggregate over the written issues.
    fatal = written_issues.where(F.col("rule").isin(*rules.fatal_rules)).limit(1).count() > 0
    counts = {"issues": written_issues.count(), "profiles": 0, "tag_counts": 0}
    if not fatal:
        build_profiles(t, rules).write.mode("overwrite").parquet(f"{run_dir}/profiles")
        written = spark.read.parquet(f"{run_dir}/profiles")
        tags.count_tags(written).write.mode("overwrite").parquet(f"{run_dir}/tag_counts")
        counts["profiles"] = written.count()
        counts["tag_counts"] = spark.read.parquet(f"{run_dir}/tag_counts").count()
    _mark_committed(spark, run_dir)
    return spark.createDataFrame(
        [("profiles", counts["profiles"]), ("tag_counts", counts["tag_counts"]), ("issues", counts["issues"])],
        "table string, rows bigint",
    )


def migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole migration into a fresh folder under the shared folder."""
    return run_migration(spark, data_dir, new_work_dir(spark, "migration"))


CSV_OUTPUTS = {"profiles": PROFILE_COLUMNS, "tag_counts": ("tag_name", "tag_count"), "issues": ISSUE_COLUMNS}


def deliver_csv(
    spark: SparkSession, read: Callable[[], src.DonorTables], columns: dict[str, list[str]], out_dir: str, rules: Rules
) -> DataFrame:
    """Validate, write the issues as CSV and, if none is fatal, profiles and tag counts too.

    columns: those of the run's own exports. They are checked first, and `read` is only
    called if none is missing.

    Returns (output, written, rows, fatal). An output that is not written, or whose
    writing is stopped, stays as an earlier run left it.
    """
    if src.has_missing_columns(columns):
        found = quality.header_issues(spark, columns, rules)
    else:
        t = read()
        verdicts = contacts.domain_verdicts(t.domain_status)
        found = quality.issues(spark, columns, t.constituents, t.emails, t.donations, t.tag_mapping, verdicts, rules)
    publish_csv(found, f"{out_dir}/issues")
    fatal = read_published(spark, f"{out_dir}/issues", list(ISSUE_COLUMNS)).where("severity = 'fatal'").count()
    if not fatal:
        publish_csv(build_profiles(t, rules), f"{out_dir}/profiles")
        delivered = read_published(spark, f"{out_dir}/profiles", list(PROFILE_COLUMNS))
        publish_csv(tags.count_tags(delivered), f"{out_dir}/tag_counts", single_file=True)
    rows = []
    for output, names in CSV_OUTPUTS.items():
        written = output == "issues" or not fatal
        rows.append((output, written, read_published(spark, f"{out_dir}/{output}", list(names)).count() if written else 0, fatal))
    return spark.createDataFrame(rows, "output string, written boolean, rows bigint, fatal bigint")


def csv_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver an export and then the next, corrected one to the same place; non-positive gifts stop a run too."""
    rules = replace(DEFAULT_RULES, fatal_rules=(*DEFAULT_RULES.fatal_rules, "amount_non_positive"))
    earlier_columns = {name: src.read_raw(spark, data_dir, name).columns for name in src.DONOR_EXPORTS}
    out_dir = new_work_dir(spark, "csv-migration")
    exports = ((src.read_donor_tables, earlier_columns), (src.read_next_export, src.next_columns(spark, data_dir)))
    runs = None
    for run, (read, columns) in enumerate(exports, 1):
        result = deliver_csv(spark, lambda read=read: read(spark, data_dir, rules), columns, out_dir, rules)
        result = result.select(F.lit(run).alias("run"), "*")
        runs = result if runs is None else runs.unionByName(result)
    return runs


# CSV exports


def export_profiles_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write profiles as a CSV folder and return the folder read back as text."""
    publish_csv(build_profiles(src.read_donor_tables(spark, data_dir)), path)
    return read_published(spark, path, list(PROFILE_COLUMNS))


def export_tag_counts_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write tag counts as one ordered CSV file and read it back with line numbers."""
    t = src.read_donor_tables(spark, data_dir)
    records = t.constituents.select("row_seq", "patron_id", "tags")
    counted = tags.count_tags(tags.canonical_tags(records, tags.load_tag_mapping(t.tag_mapping)))
    publish_csv(counted, path, single_file=True)
    back = read_published(spark, path, ["tag_name", "tag_count"])
    # One file read without splitting is one partition, so ids follow file order.
    return back.select(
        (F.monotonically_increasing_id() + 1).alias("line"),
        F.coalesce(F.col("tag_name"), F.lit("")).alias("tag_name"),
        F.col("tag_count").cast("bigint").alias("tag_count"),
    )


def export_issues_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the issues as a CSV folder and read it back."""
    from donorflow.plans.core import issues

    publish_csv(issues(spark, data_dir), path)
    back = read_published(spark, path, list(ISSUE_COLUMNS))
    return back.withColumn("patron_id", F.col("patron_id").cast("bigint"))


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles written as CSV under the shared folder, read back."""
    return export_profiles_to(spark, data_dir, new_work_dir(spark, "export-profiles"))


def export_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts written as one CSV file under the shared folder, read back."""
    return export_tag_counts_to(spark, data_dir, new_work_dir(spark, "export-tag-counts"))


def export_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues written as CSV under the shared folder, read back."""
    return export_issues_to(spark, data_dir, new_work_dir(spark, "export-issues"))
