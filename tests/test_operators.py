"""Operator cases on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest

from pyspark.sql import functions as F

from donorflow.functions import format_money, is_well_formed, parse_amount, parse_entry_date, render_timestamp, strip
from donorflow.operators import cleaning, contacts, giving, refunds, reports, tags
from donorflow.sources import tables as src

C_SCHEMA = ", ".join(f"{c} {t}" for c, t in src.CONSTITUENT_COLUMNS)
E_SCHEMA = ", ".join(f"{c} {t}" for c, t in src.EMAIL_COLUMNS)
D_SCHEMA = ", ".join(f"{c} {t}" for c, t in src.DONATION_COLUMNS)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_amounts(spark):
    vals = ["$1,234.50", "1234.5", " $1,234.50 ", "-$5.00", "$50", "($5.00)", "$", "inf", "ten dollars", "1.2.3", None, "1.005", "1e3"]
    got = [r[0] for r in one_col(spark, vals).select(parse_amount(F.col("s"))).collect()]
    assert got == [
        Decimal("1234.50"), Decimal("1234.50"), Decimal("1234.50"), Decimal("-5.00"), Decimal("50.00"),
        None, None, None, None, None, None, Decimal("1.01"), Decimal("1000.00"),
    ]


def test_money_format(spark):
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("0"),), (Decimal("-5"),), (None,)], "x decimal(18,2)")
    assert [r[0] for r in df.select(format_money(F.col("x"))).collect()] == ["$1,234.50", "$0.00", "$-5.00", None]


def test_entry_dates(spark):
    vals = ["Mar 04, 2011", "03/04/2011", "03/04/2011 7:05", "02/30/2011", "03/04/2011 7:05:09", None, "3/4/11",
            "March 4, 2011", " Mar 04, 2011", "2011-03-04", "04/05/2020 3:15 PM"]
    got = [r[0] for r in one_col(spark, vals).select(render_timestamp(parse_entry_date(F.col("s")))).collect()]
    assert got == ["2011-03-04 00:00:00", "2011-03-04 00:00:00", "2011-03-04 07:05:00", None, None, None, None,
                   None, None, "2011-03-04 00:00:00", None]


def test_strip_unicode_space(spark):
    got = one_col(spark, ["  x 　", "\t", "y"]).select(strip(F.col("s"))).collect()
    assert [r[0] for r in got] == ["x", "", "y"]


def test_email_syntax(spark):
    vals = ["a@b.co", "A.B@Example.ORG", "a..b@x.com", "a@@x.com", "a b@x.com", "ab", "a@x", "a@-x.com", "a@x.c0",
            "x" * 250 + "@b.co", None, "a@b.co\n"]
    got = [r[0] for r in one_col(spark, vals).select(is_well_formed(F.col("s"))).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, False, False, False]


def test_constituent_type_and_background(spark):
    rows = [
        (1, 1, "A", "B", None, None, "Acme", None, "Chef", None, "Single"),
        (2, 2, "A", None, None, None, "Acme", None, "Chef", None, "Unknown"),
        (3, 3, "A", None, None, None, None, None, None, None, None),
        (4, 4, None, None, None, None, "NONE", None, None, None, None),
        (5, 5, None, None, None, None, "Retired", None, None, None, None),
        (6, 6, None, None, None, None, "Used to work here.", None, None, None, None),
        (7, 7, " ", "", None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, C_SCHEMA)
    got = df.select(cleaning.constituent_type().alias("t"), cleaning.background_info().alias("b")).collect()
    assert [r.t for r in got] == ["Person", "Company", "Unknown", "Unknown", "Company", "Company", "Person"]
    assert [r.b for r in got][:3] == ["Job Title: Chef; Marital Status: Single", "Job Title: Chef", ""]


def test_canonical_tags_inline_and_join_paths_agree(spark, monkeypatch):
    recs = spark.createDataFrame(
        [(1, 1, "q, p,r ,q"), (2, 2, "p,,q"), (3, 3, None), (4, 4, "z, z")], "row_seq bigint, patron_id bigint, tags string"
    )
    mapping = spark.createDataFrame([("p", "z"), ("q", "z")], "name string, mapped_name string")
    inline = {r.row_seq: r.tags for r in tags.canonical_tags(recs, mapping).collect()}
    assert inline == {1: "r, z", 2: ", z", 3: None, 4: "z"}
    monkeypatch.setattr(tags, "MAX_INLINE_MAPPING", 0)
    joined = {r.row_seq: r.tags for r in tags.canonical_tags(recs, mapping).collect()}
    assert joined == inline
    empty = spark.createDataFrame([], "name string, mapped_name string")
    monkeypatch.undo()
    assert {r.row_seq: r.tags for r in tags.canonical_tags(recs, empty).collect()}[2] == ", p, q"


def test_mapping_one_hop_and_closure(spark):
    raw = spark.createDataFrame(
        [(1, "p ", "q"), (2, "q", "r"), (3, "s", "s"), (4, "a", "b"), (5, "b", "a"), (6, "p", "q2")],
        "row_seq bigint, name string, mapped_name string",
    )
    m = tags.load_tag_mapping(raw)
    assert {r.name: r.mapped_name for r in m.collect()} == {"p": "q2", "q": "r", "s": "s", "a": "b", "b": "a"}
    closure = {r.name: (r.final, r.hops, r.cyclic) for r in tags.mapping_closure(m).collect()}
    assert closure["q"] == ("r", 1, False)
    assert closure["s"] == ("s", 0, False)
    assert closure["a"][0] is None and closure["a"][2] is True
    recs = spark.createDataFrame([(1, 1, "p")], "row_seq bigint, patron_id bigint, tags string")
    assert tags.canonical_tags(recs, m).collect()[0].tags == "q2"


def _emails_case(spark, primaries, listed):
    cons = spark.createDataFrame(
        [(i + 1, 7, "F", "L", None, p, None, None, None, None, None) for i, p in enumerate(primaries)], C_SCHEMA
    )
    em = spark.createDataFrame([(10 + i, 7, e) for i, e in enumerate(listed)], E_SCHEMA)
    verdicts = spark.createDataFrame([("dead.test", False)], "domain string, deliverable boolean")
    valid = contacts.valid_emails(contacts.flag_emails(em, verdicts))
    out = contacts.resolve_emails(cons, valid, verdicts).orderBy("row_seq").collect()
    return [(r.email1, r.email2) for r in out]


def test_primary_and_secondary_email_cases(spark):
    a, b, c, x = "a@ok.test", "b@ok.test", "c@ok.test", "x@dead.test"
    assert _emails_case(spark, [b], [a, b, c]) == [(b, a)]
    assert _emails_case(spark, [x], [x, None, a, b]) == [(a, b)]
    assert _emails_case(spark, [None], [x, None, a, b]) == [(a, b)]
    assert _emails_case(spark, [a], [a, a]) == [(a, None)]
    assert _emails_case(spark, [a], []) == [(a, None)]
    assert _emails_case(spark, [x], [x]) == [(None, None)]
    assert _emails_case(spark, [a.upper()], [a]) == [(a.upper(), a)]
    assert _emails_case(spark, [c, a], [a, b]) == [(c, a), (a, a)]


def _gift(seq, pid, amount, date, status="Paid"):
    return (seq, pid, amount, date, "Card", "Fund", status, dt.datetime(2020, 1, 1))


def test_giving_summary_cases(spark):
    lines = [
        _gift(1, 1, "$1,000.00", "2020-01-01"), _gift(2, 1, "$250.00", "2020-02-01"),
        _gift(3, 1, "$40.00", "2021-01-01", "Refunded"),
        _gift(4, 2, None, "2020-01-01"),
        _gift(5, 3, "$10.00", "2020-05-05"), _gift(6, 3, "$20.00", "2020-05-05"), _gift(7, 3, "$5.00", "2021-05-05", "Refunded"),
        _gift(8, 4, "$5.00", None), _gift(9, 4, "$6.00", "2019-01-01"),
        _gift(10, None, "$5.00", "2019-01-01"),
    ]
    d = src.type_donations(spark.createDataFrame(lines, D_SCHEMA))
    s = {r.patron_id: r for r in giving.donation_summary(giving.paid(d)).collect()}
    assert s[1].lifetime_donations == "$1,250.00" and s[1].most_recent_donation_date == "2020-02-01"
    assert s[2].lifetime_donations == "$0.00" and s[2].most_recent_donation_amount is None
    assert s[3].most_recent_donation_amount == "$10.00"
    assert s[4].most_recent_donation_date == "2019-01-01" and s[4].most_recent_donation_amount == "$6.00"
    assert None not in s


def test_running_sums_match_brute_force_under_skew(spark):
    # One hot key holding most rows, spread over many range partitions.
    rows = [(1 if i % 5 else (i % 7) + 2, i % 13, i, i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, d int, seq long, v long")
    from donorflow.operators.sequences import running_sums

    out = running_sums(df, ["k"], ["d", "seq"], {"total": F.col("v")}, partitions=16)
    got = {r.seq: r.total for r in out.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        acc = 0
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            acc += r[3]
            want[r[2]] = acc
    assert got == want


@pytest.mark.parametrize("small_rows", [100_000, 0])
def test_count_below_matches_brute_force(spark, small_rows):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    from donorflow.operators.sequences import count_below

    got = {r.id: r.below for r in count_below(df, "v", "below", small_rows).collect()}
    for i, v in enumerate(vals):
        want = None if v is None else sum(1 for w in vals if w is not None and w < v)
        assert got[i] == want


def test_households_connect_chains(spark):
    from donorflow.operators.households import connected_ids

    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "patron_id long")
    held = spark.createDataFrame(
        [("a", 5), ("a", 4), ("b", 4), ("b", 3), ("c", 3), ("c", 1), ("d", 7), ("d", 8), ("e", 2)],
        "address string, patron_id long",
    )
    got = {r.patron_id: (r.household_id, r.size) for r in connected_ids(nodes, held).collect()}
    assert got == {1: (1, 4), 3: (1, 4), 4: (1, 4), 5: (1, 4), 2: (2, 1), 6: (6, 1), 7: (7, 2), 8: (7, 2)}


def test_households_match_union_find(spark):
    import random

    from donorflow.operators.households import connected_ids

    rng = random.Random(7)
    ids = list(range(1, 301))
    held = {(f"r{rng.randrange(150)}", rng.choice(ids)) for _ in range(220)}
    held |= {(f"chain{i}", i) for i in range(200, 240)} | {(f"chain{i}", i + 1) for i in range(200, 240)}
    held |= {("pooled", i) for i in ids[::3]}
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_address = {}
    for address, pid in held:
        by_address.setdefault(address, []).append(pid)
    for members in by_address.values():
        for pid in members[1:]:
            a, b = root(members[0]), root(pid)
            parent[max(a, b)] = min(a, b)
    members_of = {}
    for i in ids:
        members_of.setdefault(root(i), []).append(i)
    want = {i: (min(members_of[root(i)]), len(members_of[root(i)])) for i in ids}

    nodes = spark.createDataFrame([(i,) for i in ids], "patron_id long")
    edges = spark.createDataFrame(sorted(held), "address string, patron_id long")
    got = {r.patron_id: (r.household_id, r.size) for r in connected_ids(nodes, edges).collect()}
    assert got == want


def test_tag_cooccurrence_brute_force(spark):
    recs = spark.createDataFrame([(1, "a, b, c"), (2, "b, a"), (3, "c"), (4, ", a")], "row_seq bigint, tags string")
    got = {(r.tag_a, r.tag_b): r.records for r in reports.tag_cooccurrence(recs).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("", "a"): 1}


def test_approximate_reports_within_bounds(spark):
    lines = [_gift(i, i % 500 if i % 3 else i % 40, f"${(i * 7) % 1000}.00", "2020-01-01") for i in range(1, 6001)]
    paid = giving.paid(src.type_donations(spark.createDataFrame(lines, D_SCHEMA)))
    est = reports.approx_campaign_donors(paid).collect()[0].donors_estimate
    exact = paid.select("patron_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact
    q = reports.gift_amount_quantiles(paid).collect()[0]
    amounts = sorted(float(r.amount) for r in paid.collect())
    n = len(amounts)
    for frac, value in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75), (0.9, q.p90)):
        ranks = [i for i, a in enumerate(amounts) if a == value]
        assert ranks and min(abs(i - frac * n) for i in ranks) <= 0.01 * n + 1


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from donorflow.operators import components

    rounds = []
    written = components.checkpointed
    monkeypatch.setattr(components, "checkpointed", lambda df: rounds.append(1) or written(df))
    chain = [1, *range(400, 1, -1)]
    links = [(i, member) for i, pair in enumerate(zip(chain, chain[1:])) for member in pair]
    found = components.connected_components(spark.createDataFrame(links, "group long, member long")).collect()
    assert len(found) == 400 and {r.component for r in found} == {1}
    assert len(rounds) < 22


def test_near_matches_need_a_second_trait(spark):
    from donorflow.operators.matching import fuzzy_duplicates

    blank = dict.fromkeys(c for c, _ in src.CONSTITUENT_COLUMNS)
    people = [("Jon", "Smith", "home@x.example", None), ("John", "Smyth", None, None), ("John", "Smith", "other@x.example", None),
              ("Ana", "Meyer", None, "2020-01-02"), ("Anna", "Meier", None, "Jan 02, 2020"), ("Jane", "Smith", "home@x.example", None)]
    rows = [tuple((blank | dict(row_seq=i, patron_id=i, first_name=f, last_name=n, primary_email=e, date_entered=d)).values())
            for i, (f, n, e, d) in enumerate(people)]
    records = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in src.CONSTITUENT_COLUMNS))
    emails = spark.createDataFrame([(1, 1, "HOME@x.example")], "row_seq long, patron_id long, email string")
    found = {(r.row_seq, r.key_kind, r.survivor_id) for r in fuzzy_duplicates(records, emails).collect()}
    assert found == {(0, "address", 0), (1, "address", 0), (5, "address", 0), (3, "entry_day", 3), (4, "entry_day", 3)}


def test_closure_follows_any_chain_and_circle(spark):
    """Equal to following each name by itself; a chain of 10,000 names takes few rounds."""
    rng = random.Random(21)
    target = {f"n{n}": f"n{rng.randrange(400)}" for n in range(300)}
    target |= {f"chain{n:05}": f"chain{n + 1:05}" for n in range(10_000)}
    target |= {"self": "self", "c1": "c2", "c2": "c3", "c3": "c4", "c4": "c1", "tail1": "tail2", "tail2": "c3"}

    def follow(name):
        path = [name]
        while path[-1] in target and target[path[-1]] != path[-1]:
            if target[path[-1]] in path:
                return None, len(path) - 1, True
            path.append(target[path[-1]])
        return path[-1], len(path) - 1, False

    found = {r.name: (r.final, r.hops, r.cyclic) for r in tags.mapping_closure(spark.createDataFrame(list(target.items()), "name string, mapped_name string")).collect()}
    last = target.keys() - {name for name in target if name.startswith("chain")}
    assert found.keys() == target.keys()
    assert {name: found[name] for name in last} == {name: follow(name) for name in last}
    assert all(found[f"chain{n:05}"] == ("chain10000", 10_000 - n, False) for n in range(10_000))


def test_refunds_take_the_latest_open_gift(spark):
    """Equal to walking through the lines in order, with one patron who holds most of them."""
    rng = random.Random(22)
    rows = []
    for seq in range(1500):
        patron = rng.choice([100, 100, 100, 1, 2, None])
        day = rng.choice([dt.date(2021, 1, 1) + dt.timedelta(rng.randrange(200))] * 30 + [None])
        rows.append((seq, patron, Decimal(rng.choice(["5.00", "5.00", "20.00"])), day, rng.choice(["Paid", "Refunded", "Refunded", "refunded", None])))
    rows += rng.sample(rows, 100)  # delivered twice
    df = spark.createDataFrame(rows, "row_seq long, patron_id long, amount decimal(18,2), gift_date date, status string").repartition(6)
    still_open, expected = {}, set()
    for seq, patron, amount, day, status in sorted(set(rows), key=lambda r: (r[3] or dt.date.min, r[0])):
        gifts = still_open.setdefault((patron, amount), [])
        complete = patron is not None and day is not None
        if status == "Paid" and complete:
            gifts.append((seq, day))
        elif status == "Refunded":
            expected.add((seq, patron, amount, day, *(gifts.pop() if complete and gifts else (None, None))))
    found = [tuple(r) for r in refunds.refund_matches(df).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert sum(row[4] is not None for row in found) > 200
    assert refunds.refund_matches(df.limit(0)).count() == 0


def test_subtotals_count_each_donor_once_without_copying_their_rows(spark):
    gifts = [
        (1, "Gala", "Card", 2020, "5.00"), (1, "Gala", "Card", 2020, "5.00"), (1, "Gala", "Cash", 2021, None), (1, None, "Card", 2021, "1.00"),
        (2, None, None, None, "2.50"), (2, None, "Card", 2020, "-1.00"), (2, "", "Cash", 2020, "3.00"), (2, "Gala", "Cash", 2020, "7.00"),
        (None, "Gala", "Card", 2020, "4.00"), (None, None, None, None, None), (None, "Alone", None, 2022, None),
    ]
    paid = spark.createDataFrame(gifts, "patron_id bigint, campaign string, payment_method string, year int, amount string").select(
        "patron_id", "campaign", "payment_method", F.make_date("year", F.lit(3), F.lit(1)).alias("gift_date"), F.col("amount").cast("decimal(18,2)")
    )
    expected = {}
    for patron, *values, amount in gifts:
        for by in product([True, False], repeat=3):
            group = expected.setdefault((*by, *[v if chosen else None for v, chosen in zip(values, by)]), [0, Decimal("0.00"), set()])
            group[0] += 1
            group[1] += Decimal(amount or 0)
            group[2] |= {patron} - {None}
    found = reports.giving_subtotals(paid)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(
        str((*key, lines, total, len(donors))) for key, (lines, total, donors) in expected.items()
    )
    assert reports.giving_subtotals(paid.limit(0)).count() == 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [part.split("]")[0] for part in plan.split("Aggregate [")[1:]]
    assert sum("patron_id" in columns for columns in grouped) == 1
