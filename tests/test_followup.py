"""Statements, corrections, joint giving, appeals and the account of gift lines against brute force."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from donorflow.operators import giving, households, reports
from donorflow.plans import followup, migration
from donorflow.plans import reports as report_plans
from donorflow.plans.core import merged_profiles
from donorflow.sources.tables import EXPECTED_COLUMNS, DonorTables, read_donor_tables, read_next_export, scan_donations
from donorflow.session import new_work_dir


def test_statements_and_lines_set_aside_hold_every_paid_line_once(spark, data_root):
    t = read_donor_tables(spark, f"{data_root}/odd")
    out = new_work_dir(spark, "statement-test")
    issued = {(r.patron_id, r.year): r for r in followup.issue_statements(t, out).collect()}
    lines, aside = (spark.read.parquet(f"{out}/{name}").collect() for name in ("lines", "set_aside"))
    paid = {r.row_seq for r in giving.paid(t.donations).collect()}
    assert Counter([r.row_seq for r in lines] + [r.row_seq for r in aside]) == Counter(dict.fromkeys(paid, 1))
    assert {r.reason for r in aside} <= {"unknown_patron", "undated", "faulty_amount"}
    held = {}
    for r in sorted(lines, key=lambda r: (r.gift_date, r.row_seq)):
        held.setdefault((r.patron_id, r.year), []).append(r)
    assert held.keys() == issued.keys()
    for key, own in held.items():
        assert [r.line for r in own] == list(range(1, len(own) + 1))
        assert (issued[key].lines, issued[key].total) == (len(own), sum(r.amount for r in own))


def test_statements_read_each_gift_line_once(spark):
    rows = {  # made up for the test
        "constituents": [(n, n, "Ada", "Moss") + (None,) * 7 for n in range(9)],
        "emails": [(n, n, f"ada{n}@example.org") for n in range(9)],
        "donations": [(n, n % 11, "$5.00", "2021-05-01", "Card", "Gala", "Paid", None) for n in range(60)],
        "tag_mapping": [],
        "domain_status": [("example.org", True)],
    }
    made = {name: spark.createDataFrame(rows[name], ", ".join(map(" ".join, columns))) for name, columns in EXPECTED_COLUMNS.items()}
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    donations = scan_donations(made["donations"].mapInArrow(counted, made["donations"].schema))
    followup.issue_statements(DonorTables(**{**made, "donations": donations}), new_work_dir(spark, "statement-test"))
    assert read.value == 60


def test_corrections_lead_from_the_old_statements_to_the_new(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    totals = lambda t: {(r.patron_id, r.year): (r.lines, r.total) for r in followup.statements.statement_totals(followup.judged_lines(t)).collect()}
    old, new = totals(read_donor_tables(spark, data_dir)), totals(read_next_export(spark, data_dir))
    found = {(r.patron_id, r.year): r for r in followup.statement_corrections(spark, data_dir).collect()}
    assert found.keys() == {key for key in old.keys() | new.keys() if old.get(key) != new.get(key)} and found
    for key, r in found.items():
        assert (r.old_lines, r.old_total) == old.get(key, (0, 0)) and (r.new_lines, r.new_total) == new.get(key, (0, 0))
        assert r.action == ("issue" if key not in old else "withdraw" if key not in new else "replace")


def test_lines_of_one_patron_are_judged_in_several_tasks(spark):
    lines = spark.range(4000).select(
        F.col("id").alias("row_seq"), F.when(F.col("id") % 2 == 0, 100).cast("long").alias("patron_id"), F.lit(date(2020, 5, 1)).alias("gift_date"),
        F.lit(5).cast("decimal(18,2)").alias("amount"), F.lit("Card").alias("payment_method"), F.lit("Fund").alias("campaign"),
    )
    patrons = spark.createDataFrame([(100,), (100,), (101,), (None,)], "patron_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        judged = followup.statements.judge_lines(lines, patrons)
        tasks = judged.groupBy("patron_id", "reason", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for patron, reason in ((100, None), (None, "unknown_patron")):
        own = [r["count"] for r in tasks if (r.patron_id, r.reason) == (patron, reason)]
        assert sum(own) == 2000 and max(own) < 1500


def test_joint_giving_matches_brute_force(spark):
    rng = random.Random(8)
    members = [(p, p % 7, 1 if p % 7 == 6 else 5) for p in range(34)]
    gifts = [(i, rng.randrange(40), date(2015, 1, 1) + timedelta(rng.randrange(3000)) if rng.random() < 0.95 else None) for i in range(300)]
    lines = spark.createDataFrame(gifts, "row_seq long, patron_id long, gift_date date").withColumn("amount", F.lit(1).cast("decimal(18,2)"))
    episodes = [tuple(r) for r in reports.giving_episodes(lines, 100).select("patron_id", "first_gift", "last_gift").collect()]
    table = spark.createDataFrame(members, "patron_id long, household_id long, size long")
    got = {r.patron_id: (r.household_id, r.lines, r.joint_lines) for r in households.joint_giving(table, lines, reports.giving_episodes(lines, 100)).collect()}
    want = {}
    for patron, household, size in members:
        own = [day for _, p, day in gifts if p == patron and day]
        others = {p for p, h, _ in members if h == household and p != patron}
        joint = sum(any(p in others and a <= day <= b for p, a, b in episodes) for day in own)
        if own and size > 1:
            want[patron] = (household, len(own), joint)
    assert got == want and any(0 < joint < n for _, n, joint in want.values())


def test_gifts_and_episodes_of_a_household_are_put_in_order_together(spark):
    members = spark.createDataFrame([(1, 1, 2), (2, 1, 2)], "patron_id long, household_id long, size long")
    lines = spark.createDataFrame([], "row_seq long, patron_id long, gift_date date, amount decimal(18,2)")
    found = households.joint_giving(members, lines, reports.giving_episodes(lines))
    # Only the household of each gift and of each episode is looked up.
    assert found._jdf.queryExecution().analyzed().toString().count("Join ") == 2


def test_appeals_reach_each_household_once(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        rows = followup.appeal_mailing_list(spark, data_dir).collect()
        addresses = [r.email.lower() for r in rows]
        assert len(set(addresses)) == len(addresses) == len({r.household_id for r in rows})
        home = {r.patron_id: r.household_id for r in report_plans.households_by_email(spark, data_dir).collect()}
        email = {r.patron_id: r.email1 for r in merged_profiles(spark, data_dir).collect() if r.email1}
        last = {r.patron_id: r.gift_date for r in giving.latest_donation(giving.paid(read_donor_tables(spark, data_dir).donations)).collect()}
        best = {}
        for patron in sorted(email, key=lambda p: (-(last.get(p) or date.min).toordinal(), p)):
            best.setdefault(home[patron], (patron, email[patron]))
        assert {r.household_id: (r.patron_id, r.email) for r in rows} == best
        totals = {r.household_id: (r.lifetime, r.latest_gift_date) for r in report_plans.household_giving(spark, data_dir).collect()}
        assert all(totals[r.household_id] == (r.lifetime, r.latest_gift_date) for r in rows)


def test_profiles_that_lack_gifts_are_reported(spark, data_root):
    t = read_donor_tables(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError, match="add up to"):
        followup.reconcile(followup.account_for_lines(t), migration.build_profiles(t).where("row_seq % 2 = 0"))
