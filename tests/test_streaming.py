"""Streaming jobs: exactly-once results across batches, restarts and redeliveries."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from donorflow.sources import tables as src
from donorflow.streaming import bursts

D_SCHEMA = ", ".join(f"{c} {t}" for c, t in src.DONATION_COLUMNS)


def _line(seq, pid, amount, date, status, received):
    return (seq, pid, amount, date, "Card", "Fund", status, received)


def _batches():
    t0 = dt.datetime(2021, 1, 1, 9, 0)
    day = dt.timedelta(days=1)
    first = [
        _line(1, 1, "$10.00", "2020-12-30", "Paid", t0),
        _line(2, 1, "$5.00", "2020-12-31", "Paid", t0 + day),
        _line(3, 2, "ten dollars", "2020-12-31", "Paid", t0 + day),
        _line(2, 1, "$5.00", "2020-12-31", "Paid", t0 + day),  # redelivered in the same file
    ]
    second = [
        _line(4, None, "$7.00", "2021-01-02", "Paid", t0 + 2 * day),
        _line(5, 2, None, "2021-02-30", "Paid", t0 + 3 * day),
        _line(6, 3, "$100.00", "2020-10-01", "Paid", t0 + 3 * day),  # arrives months after the gift
        _line(1, 1, "$10.00", "2020-12-30", "Paid", t0),  # redelivered copy, days later in the export
    ]
    third = [
        _line(7, 1, "$1.00", "2021-01-05", "paid", t0 + 5 * day),
        _line(8, 1, "$2.00", None, "Paid", t0 + 5 * day),
        _line(9, 3, "$3.00", "2021-01-05", "Refunded", t0 + 40 * day),
        _line(6, 3, "$100.00", "2020-10-01", "Paid", t0 + 3 * day),  # copy that arrives weeks later
    ]
    return [first, second, third]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, D_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_lines(spark):
    rows = [r for b in _batches() for r in b]
    return src.type_donations(spark.createDataFrame(rows, D_SCHEMA))


def test_bursts_are_the_same_however_lines_arrive(spark):
    rng = random.Random(9)
    hour = dt.timedelta(hours=1)
    rows, moment = [], dt.datetime(2021, 3, 1, 22, 0)
    for seq in range(240):
        moment += rng.choice([dt.timedelta(0), hour / 3, hour, hour + dt.timedelta(microseconds=1), 5 * hour])
        rows.append(_line(seq, rng.choice([1, 1, 2, None]), rng.choice(["$2.50", None]), "2021-03-01", "Pledged", moment))
    rows += [_line(1000 + i, 3, "$1.00", None, "Paid", moment + i * hour) for i in range(60)]  # one burst over several days
    want, last = [], {}
    for seq, patron, amount, *_, received in sorted(rows, key=lambda r: r[-1]):
        if patron is None:
            continue
        if patron not in last or received - last[patron][2] > hour:
            last[patron] = [patron, received, received, 0, 0]
            want.append(last[patron])
        last[patron][2] = received
        last[patron][3] += 1
        last[patron][4] += float(amount[1:]) if amount else 0
    want = sorted(tuple(burst) for burst in want if burst[3] > 1)
    work = tempfile.mkdtemp(prefix="bursts-")
    rng.shuffle(rows)
    for part in (rows[:100], rows[90:200], rows[200:]):  # some lines come twice
        _land(spark, f"{work}/landing", part)
        found = bursts.donation_bursts(spark, f"{work}/landing", f"{work}/bursts", f"{work}/ckpt")
    assert sorted((*r[:4], float(r.total)) for r in found.collect()) == want and len(want) > 10


def test_pieces_of_bursts_are_joined_in_one_pass(spark):
    t0 = dt.datetime(2021, 3, 1)
    hours = [(1, 1.0), (1, 1.5), (1, 5.0), (1, 9.0), (1, 9.5), (1, 23.5), (1, 24.0), (1, 24.5), (2, 3.0), (2, 30.0)]
    pieces = spark.createDataFrame(
        [(patron, t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=h), 1, Decimal(2)) for patron, h in hours], bursts.BURSTS
    )
    found = bursts.find_bursts(pieces)
    assert sorted((r.patron_id, (r.burst_start - t0) / dt.timedelta(hours=1), r.lines, r.total) for r in found.collect()) == [
        (1, 1.0, 2, 4), (1, 9.0, 2, 4), (1, 23.5, 3, 6)
    ]
    assert bursts.find_bursts(pieces.limit(0)).count() == 0
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
