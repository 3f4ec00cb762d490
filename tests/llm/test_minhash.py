"""Shingle near duplicates against a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from donorflow.llm import minhash
from tests.llm.helpers import ODD_TEXTS, documents


def shingles(text, width=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def expected(texts, percent):
    """(id, set size, smallest id reachable) by comparing each text with each."""
    sets = [shingles(text) for text in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if at == high else at for at in label]
    return {(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for group in range(12):  # copies with a few edits each, so that many pairs lie close to the limit
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 12, 150, 400]))]
        texts += [edited(rng, words, rng.randrange(6)) for _ in range(15)]
    chain = [f"c{n}" for n in range(400)]  # neighbours are alike, the ends aren't
    texts += [" ".join(chain[n * 8 : n * 8 + 200]) for n in range(20)]
    texts += [texts[10].upper(), texts[10], " ".join(f"long{n}" for n in range(200_000))]
    order = rng.sample(range(len(texts)), len(texts))
    texts = [texts[at] for at in order]
    docs = documents(spark, texts).withColumn("member", F.lit(1)).withColumn("n_shingles", F.lit("taken"))
    found = minhash.near_duplicates(docs, similarity=0.85)
    assert {tuple(row) for row in found.collect()} == expected(texts, 85)


def test_clusters_of_many_blocks(spark, monkeypatch):
    """All sets share keys, but only two of each group are alike, wherever their blocks lie."""
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 9000)
    base = [f"b{n}" for n in range(300)]
    rng = random.Random(4)
    texts = []
    for group in range(9):
        own = base[:]
        for at in rng.sample(range(300), 9):
            own[at] = f"g{group}-{at}"
        texts += [" ".join(own), " ".join(own[:-1] + [f"end{group}"])]
    found = minhash.near_duplicates(documents(spark, texts), similarity=0.85)
    assert {tuple(row) for row in found.collect()} == expected(texts, 85)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(5)
    for _ in range(300):
        one = rng.integers(0, 1 << 16, 63, np.uint64)
        other = one.copy()
        other[rng.choice(63, 17, replace=False)] ^= np.uint64(1)
        assert np.intersect1d(minhash.signature_keys(one), minhash.signature_keys(other)).size


def test_repeated_and_missing_keys(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = documents(spark, [a, b, a, a, b, None], ids=[4, 4, 7, None, None, None])
    rows = sorted(minhash.near_duplicates(docs, similarity=0.85).collect(), key=str)
    assert len(rows) == 6
    assert [row["component_id"] for row in rows if row["n_shingles"]] == [4] * 5
    assert sum(row["kept"] for row in rows) == 3
    assert minhash.near_duplicates(documents(spark, [])).count() == 0
