"""The batch migration, CSV exports and the incremental refresh."""

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from donorflow.operators import tags
from donorflow.plans import core, migration, refresh
from donorflow.plans.profiles import PROFILE_COLUMNS, build_profiles
from donorflow.sources.tables import CHANGES, read_donor_tables, read_next_export, read_raw
from tests.helpers import rows_of


def test_migration_gate_and_rerun(spark, data_root):
    out = tempfile.mkdtemp(prefix="migration-")
    data_dir = f"{data_root}/sf0.001"
    result = {r.table: r.rows for r in migration.run_migration(spark, data_dir, out).collect()}
    assert result["issues"] == core.issues(spark, data_dir).count()
    fatal = core.issues(spark, data_dir).where(F.col("severity") == "fatal").count() > 0
    if fatal:
        assert result["profiles"] == 0 and result["tag_counts"] == 0
    else:
        assert result["profiles"] == core.profiles(spark, data_dir).count()
    first = migration.latest_run(spark, out)
    again = {r.table: r.rows for r in migration.run_migration(spark, data_dir, out).collect()}
    assert again == result
    assert migration.latest_run(spark, out) != first


def test_csv_migration_delivers_once_the_export_is_corrected(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {(r.run, r.output): r for r in migration.csv_migration(spark, data_dir).collect()}
    t = read_next_export(spark, data_dir)
    assert not got[1, "profiles"].written and not got[1, "tag_counts"].written and got[1, "issues"].fatal > 0
    assert got[2, "issues"].fatal == 0 and got[2, "profiles"].rows == build_profiles(t).count()
    assert got[2, "tag_counts"].rows == tags.count_tags(build_profiles(t)).count()


@pytest.mark.parametrize("lacking", ["constituents", "constituent_changes"])
def test_csv_migration_stops_the_run_whose_column_is_missing(spark, data_root, lacking):
    work = tempfile.mkdtemp(prefix="csv-headers-")
    for name in (*CHANGES, *CHANGES.values(), "tag_mapping", "domain_status"):
        table = read_raw(spark, f"{data_root}/sf0.001", name)
        (table.drop("company") if name == lacking else table).write.parquet(f"{work}/{name}.parquet")
    got = {(r.run, r.output): r for r in migration.csv_migration(spark, work).collect()}
    stopped, other = (1, 2) if lacking == "constituents" else (2, 1)
    assert got[stopped, "issues"].written and got[stopped, "issues"].rows == got[stopped, "issues"].fatal == 1
    assert not got[stopped, "profiles"].written and not got[stopped, "tag_counts"].written
    assert got[other, "issues"].rows > 1 and got[2, "profiles"].written == (stopped == 1)


def test_migration_writes_profiles_without_fatal_findings(spark, data_root):
    work = tempfile.mkdtemp(prefix="migration-clean-")
    for name in ("constituents", "emails", "donations", "tag_mapping", "domain_status"):
        table = read_raw(spark, f"{data_root}/odd", name)
        if name == "donations":
            table = table.join(core.malformed_amounts(spark, f"{data_root}/odd").select("row_seq"), "row_seq", "left_anti").select(table.columns)
        table.write.parquet(f"{work}/in/{name}.parquet")
    result = {r.table: r.rows for r in migration.run_migration(spark, f"{work}/in", f"{work}/out").collect()}
    run = migration.latest_run(spark, f"{work}/out")
    for name, query in (("profiles", core.profiles), ("tag_counts", core.tag_counts), ("issues", core.issues)):
        want = rows_of(query(spark, f"{work}/in").collect())
        assert rows_of(spark.read.parquet(f"{run}/{name}").collect()) == want and result[name] == sum(want.values()) > 0


def test_missing_and_extra_columns_are_reported(spark, data_root):
    work = tempfile.mkdtemp(prefix="headers-")
    for name in ("constituents", "emails", "donations", "tag_mapping", "domain_status"):
        table = read_raw(spark, f"{data_root}/odd", name)
        table = table.drop("company").withColumn("notes", F.lit("x")) if name == "constituents" else table
        table.write.parquet(f"{work}/{name}.parquet")
    assert {(r.rule, r.severity, r.value) for r in core.issues(spark, work).collect()} == {
        ("header_mismatch", "fatal", "company"), ("header_mismatch", "fatal", "notes")}
    report = {r.rule: (r.findings, r.passed) for r in core.validation_report(spark, work).collect()}
    assert report == {"header_mismatch": (2, False), "amount_malformed": (0, True), "duplicate_patron_id": (0, True),
                      "amount_non_positive": (0, True)}


def test_profile_csv_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = migration.export_profiles_to(spark, data_dir, tempfile.mkdtemp(prefix="csv-") + "/p")
    p = core.profiles(spark, data_dir)
    as_text = p.select(*[F.col(c).cast("string") for c in p.columns])
    assert rows_of(back.collect()) == rows_of(as_text.collect())


def test_tag_count_csv_keeps_order(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = migration.export_tag_counts_to(spark, data_dir, tempfile.mkdtemp(prefix="csv-") + "/t")
    got = [(r.tag_name, r.tag_count) for r in back.orderBy("line").collect()]
    want = [(r.tag_name, r.tag_count) for r in core.tag_counts(spark, data_dir).collect()]
    assert got == want
    assert [r.line for r in back.orderBy("line").collect()] == list(range(1, len(want) + 1))


def test_issue_csv_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = migration.export_issues_to(spark, data_dir, tempfile.mkdtemp(prefix="csv-") + "/i")
    assert rows_of(back.collect()) == rows_of(core.issues(spark, data_dir).collect())


def test_refresh_equals_full_rebuild(spark, data_root):
    data_dir = f"{data_root}/odd"
    refreshed = rows_of(refresh.profiles_incremental_refresh(spark, data_dir).collect())
    assert refreshed == rows_of(build_profiles(read_next_export(spark, data_dir)).collect())


def test_refresh_sees_a_value_move_to_the_next_column(spark, data_root):
    old = read_donor_tables(spark, f"{data_root}/odd")
    moved = old.constituents.where("first_name is not null and patron_id is not null").agg(F.min("row_seq")).first()[0]
    shifted = old.constituents.withColumns({
        "last_name": F.when(F.col("row_seq") == moved, F.col("first_name")).otherwise(F.col("last_name")),
        "first_name": F.when(F.col("row_seq") != moved, F.col("first_name")),
    })
    start = old.constituents.withColumn("last_name", F.when(F.col("row_seq") != moved, F.col("last_name")))
    folder = tempfile.mkdtemp(prefix="refresh-")
    refresh.write_profiles(replace(old, constituents=start), folder)
    new = replace(old, constituents=shifted)
    assert rows_of(refresh.refresh_profiles(folder, new).collect()) == rows_of(build_profiles(new).collect())


def test_profile_changes_lead_to_the_new_profiles(spark, data_root):
    data_dir = f"{data_root}/odd"
    as_text = lambda t: {r[0]: dict(zip(r.__fields__[1:], [None if v is None else str(v) for v in r[1:]])) for r in build_profiles(t).collect()}
    old, new = as_text(read_donor_tables(spark, data_dir)), as_text(read_next_export(spark, data_dir))
    changes = refresh.profile_changes(spark, data_dir).collect()
    assert {r.action for r in changes} == {"added", "removed", "changed"}
    for r in changes:
        values = old.setdefault(r.row_seq, dict.fromkeys(PROFILE_COLUMNS[1:]))
        assert values[r.column_name] == r.old_value != r.new_value
        values[r.column_name] = r.new_value
    assert {k: v for k, v in old.items() if any(v.values())} == new


def test_household_giving_adds_up(spark, data_root):
    from donorflow.plans import reports

    data_dir = f"{data_root}/odd"
    households = reports.household_giving(spark, data_dir).collect()
    ids = core.scan_constituents(spark, data_dir).select("patron_id").distinct()
    total = core.lifetime_donations(spark, data_dir).join(ids, "patron_id").agg(F.sum("lifetime")).first()[0]
    assert sum(r.lifetime for r in households if r.lifetime is not None) == total
    assert sum(r.size for r in households) == ids.where("patron_id is not null").count()
