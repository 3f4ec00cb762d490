"""Recognising known patrons on a list that has no patron ids.

A pair of an entry and a patron's record is described by how each trait compares: equal, both
missing, one missing or different. How much each outcome speaks for the same
person is not set by hand. Expectation-maximisation finds it from the counts of all patterns: it
assumes that some pairs are the same person and others aren't, and alternates between how
likely each pattern is to be a true pair and how often the traits agree in either kind. No known
matches are needed, and names take part in any script.

Pairs are only made where a key of one or more traits is shared by few patrons. When more
patrons share everything that an entry has, none of them is probable, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.session import stored

TRAITS = ("name", "address", "company", "salutation", "job_title", "marital_status")
#: Traits that are looked up together. The mailbox is the address without its domain, which is often mistyped.
KEYS = (
    ("address",), ("address", "name"), ("address", "job_title"), ("address", "company"), ("address", "name", "job_title"),
    ("address", "name", "salutation", "marital_status"), ("name", "mailbox"), ("name", "job_title"), ("name", "company"),
    ("name", "job_title", "salutation", "marital_status"),
)
#: Patrons that may share a key: beyond them, each has a chance of less than one in so many.
MOST_SHARING = 20
EQUAL, SIMILAR, BOTH_MISSING, ONE_MISSING, DIFFERENT = range(5)


def plain(column: str) -> Column:
    """The text in lower case without outer spaces, null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def traits(records: DataFrame, *others: str) -> DataFrame:
    """The compared traits. A name is the sorted set of its words, so that names in the wrong field still agree."""
    words = F.array_sort(F.array_distinct(F.split(F.lower(F.concat_ws(" ", "first_name", "last_name")), r"[^\p{L}\p{M}\p{N}]+")))
    name = F.nullif(F.array_join(F.array_remove(words, ""), " "), F.lit(""))
    address = plain("primary_email")
    return records.select(
        *others, name.alias("name"), address.alias("address"), F.substring_index(address, "@", 1).alias("mailbox"),
        *[plain(trait).alias(trait) for trait in TRAITS[2:]],
    )


def keys() -> Column:
    """A hash for every key whose traits are all known."""
    found = [F.when(reduce(lambda a, b: a & b, [F.col(t).isNotNull() for t in key]), F.xxhash64(F.lit(n), *key)) for n, key in enumerate(KEYS)]
    return F.array_compact(F.array(*found))


def outcome(trait: str) -> Column:
    ours, theirs = F.col(f"entry.{trait}"), F.col(f"record.{trait}")
    compared = F.when(ours == theirs, EQUAL).when(ours.isNull() & theirs.isNull(), BOTH_MISSING).when(ours.isNull() | theirs.isNull(), ONE_MISSING)
    if trait == "name":
        compared = compared.when(F.arrays_overlap(F.split(ours, " "), F.split(theirs, " ")), SIMILAR)
    elif trait == "address":
        compared = compared.when(F.levenshtein(ours, theirs, 2) >= 0, SIMILAR)
    return compared.otherwise(DIFFERENT).alias(trait)


def product(factors: Iterable[float]) -> float:
    return reduce(mul, factors, 1.0)


def match_odds(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """Odds that pairs of each pattern are the same person, estimated from how many pairs have each pattern."""
    fields, total = range(len(TRAITS)), max(1, sum(count for _, count in patterns))
    same = [[0.8, 0.1, 0.5, 0.2, 0.05]] * len(TRAITS)
    other = [[0.2, 0.2, 0.5, 0.4, 0.5]] * len(TRAITS)
    share, odds = 0.3, []
    for _ in range(rounds):
        odds = [share / (1 - share) * product(same[f][levels[f]] / other[f][levels[f]] for f in fields) for levels, _ in patterns]
        true = [count * o / (1 + o) for o, (_, count) in zip(odds, patterns)]
        share = min(max(sum(true) / total, 1e-6), 1 - 1e-6)
        # One made-up pair for each outcome keeps outcomes that never occur from deciding alone.
        same, other = (
            [
                [(sum(w for w, (levels, _) in zip(weights, patterns) if levels[f] == level) + 1) / (sum(weights) + 5) for level in range(5)]
                for f in fields
            ]
            for weights in (true, [count - t for t, (_, count) in zip(true, patterns)])
        )
    return odds


def recognise(entries: DataFrame, constituents: DataFrame, key: str = "row_seq") -> DataFrame:
    """(key, patron_id, probability) for every entry; null where probably no known patron is meant.

    probability weighs the patron against all others that the entry could be, and against nobody.
    """
    listed = traits(entries, F.col(key).alias("entry_key"))
    known = traits(constituents.where(F.col("patron_id").isNotNull()), "patron_id").distinct()
    wanted = listed.select("entry_key", F.struct(*TRAITS).alias("entry"), F.explode(keys()).alias("key"))
    # Keys are compared without their records, which would be moved once for each key; only records with a rare, wanted key are fetched.
    held = known.select("patron_id", F.explode(keys()).alias("key")).join(wanted.select("key").distinct(), "key", "left_semi")
    few = held.groupBy("key").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") <= MOST_SHARING)
    shared = held.join(few, "key", "left_semi").distinct()
    records = known.select("patron_id", F.struct(*TRAITS).alias("record"), keys().alias("keys")).join(shared, "patron_id").where(F.array_contains("keys", F.col("key")))
    pairs = wanted.join(records, "key").select("entry_key", "patron_id", *map(outcome, TRAITS)).distinct()
    pairs = stored(pairs, "pairs")

    counts = [(tuple(row[:-1]), row[-1]) for row in pairs.groupBy(*TRAITS).count().collect()]  # at most 5 outcomes for each trait
    rated = [(*levels, odds) for (levels, _), odds in zip(counts, match_odds(counts))]
    odds = pairs.sparkSession.createDataFrame(rated, ", ".join(f"{trait} int" for trait in TRAITS) + ", odds double")
    best = pairs.join(F.broadcast(odds), list(TRAITS)).groupBy("entry_key", "patron_id").agg(F.max("odds").alias("odds"))
    chosen = best.groupBy("entry_key").agg(F.max(F.struct("odds", -F.col("patron_id"))).alias("first"), F.sum("odds").alias("all"))
    probability = F.col("first.odds") / (1 + F.col("all"))
    named = chosen.select(F.col("entry_key").alias(key), (-F.col("first.col2")).alias("patron_id"), probability.alias("probability")).where("probability > 0.5")
    return entries.select(key).join(named, key, "left")
