"""Recognising known people on a list without ids. All names and addresses are made up."""

import random

from donorflow.operators import linkage

COLUMNS = "patron_id long, first_name string, last_name string, primary_email string, company string, salutation string, job_title string, marital_status string"
FIRST = "Anna Björn Chloé Дмитрий Ελένη فاطمة 伟 花子 José Zoë Ravi Thandiwe".split()
LAST = "Ångström Nguyễn Иванова Παπάς حداد 王 佐藤 O'Neil García-Ruiz Mbeki Smith Kaya".split()


def people(rng, count):
    for number in range(count):
        first, last = rng.choice(FIRST), rng.choice(LAST)
        yield (
            number, first, last, rng.choice([None, f"p{number}@mail.example", f"p{number}@mail.example", f"shared{rng.randrange(20)}@mail.example"]),
            rng.choice([None, None, None, f"Firm {rng.randrange(40)}"]), rng.choice(["Mr", "Ms", "Dr", None]), rng.choice([None, f"Job {rng.randrange(60)}"]),
            rng.choice(["Single", "Married", "Unknown"]),
        )


def edited(rng, person):
    """The person as they might sign up: one or two traits missing, changed or in the wrong field."""
    _, first, last, address, *rest = person
    for change in rng.sample(range(5), rng.choice([1, 2])):
        if change == 0:
            first, last = None, f"{first} {last}"
        elif change == 1 and address:
            address = address.replace("mail", "mial")
        elif change == 2:
            first = first and first.upper()
        elif change == 3:
            rest[rng.randrange(4)] = None
        elif change == 4:
            rest[2] = "Retired"
    return first, last, address, *rest


def test_finds_edited_people_and_names_no_strangers(spark):
    rng = random.Random(31)
    everybody = list(people(rng, 4000))
    known, strangers = everybody[:3000], everybody[3000:3300]
    members = rng.sample(known, 600)
    entries = [(n, *edited(rng, person)) for n, person in enumerate(members + strangers)]
    entries.append((9999, None, None, " ", "", None, None, None))
    found = linkage.recognise(spark.createDataFrame(entries, COLUMNS.replace("patron_id", "row_seq")), spark.createDataFrame(known, COLUMNS))
    named = {row.row_seq: row.patron_id for row in found.collect()}
    assert len(named) == len(entries) and named[9999] is None
    right = sum(named[n] == person[0] for n, person in enumerate(members))
    wrong = sum(patron is not None for patron in named.values()) - right
    assert right / (right + wrong) >= 0.95 and right / len(members) >= 0.8
    non_latin = [n for n, person in enumerate(members) if not (person[1] + person[2]).isascii()]
    assert sum(named[n] == members[n][0] for n in non_latin) / len(non_latin) >= 0.8


def test_empty_tables(spark):
    nobody = spark.createDataFrame([], COLUMNS)
    entry = spark.createDataFrame([(1, "A", "B", "a@b.example", None, None, None, None)], COLUMNS.replace("patron_id", "row_seq"))
    assert [tuple(row) for row in linkage.recognise(entry, nobody).collect()] == [(1, None, None)]
    assert linkage.recognise(entry.limit(0), nobody).count() == 0
