"""Importance resampling against a plain count of all features. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from donorflow.llm import resampling
from tests.llm.helpers import ODD_TEXTS, documents


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words):
    """The same result from dictionaries, one document at a time."""
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    rows, able = {}, []
    for key, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if len(words) >= least_words:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[key][3] = rank
    return {(key, *row) for key, row in rows.items()}


@pytest.mark.parametrize("finish", [2, 100_000])
def test_equals_plain_count(spark, finish):
    rng = random.Random(1)
    words = "Alpha beta GAMMA délta ei2 zeta eta theta iota kappa".split()
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(30)))[:200] for _ in range(300)]
    texts[9] = "Beta-iota, kappa " * 3000  # far longer than the others
    target = ["beta iota kappa", "iota kappa beta beta", None, ""]
    docs = documents(spark, texts).withColumn("score", F.lit("taken")).withColumn("found", F.lit(1)).repartition(5)
    found = resampling.resample(docs, documents(spark, target), percent=20, least_words=5, finish=finish)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(row) for row in found.collect()} == expected(list(enumerate(texts)), target, 20, 5)


def test_nth_highest_with_ties(spark):
    rng = random.Random(2)
    values = [rng.choice([7, 7, 7, rng.randrange(-50, 50)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    for n in (1, 2, 250, 499, 500):
        assert resampling.nth_highest(df, n, finish=3) == sorted(values, reverse=True)[n - 1]


def test_repeated_keys_and_missing_keys(spark):
    docs = documents(spark, ["one two three"] * 40, ids=[5] * 20 + [None] * 20)
    rows = resampling.resample(docs, documents(spark, ["one two"]), percent=50, least_words=1, finish=4).collect()
    assert len(rows) == 40
    assert sorted(row["rank"] for row in rows if row["rank"]) == list(range(1, 21))


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert resampling.resample(empty, empty).count() == 0
    assert resampling.resample(documents(spark, ["a b"]), empty).first()["rank"] is None
