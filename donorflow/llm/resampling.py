"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of one to three words, hashed to a fixed number of buckets. The gain of a
bucket is the logarithm of how much more frequent it is in the target than in
the documents, kept as an array by bucket. A document's weight is the sum of the
gains of its features. Gumbel noise, computed from the document's key, turns the
highest scores into a draw without replacement in proportion to the weights.

The lowest drawn score is found by weighted medians. In every round each
partition reports the median of its remaining scores and how many it has. At least
half of the remaining scores lie in partitions whose median is at or above the
weighted median of the medians, so at least a quarter of all lies at or above it, and
likewise below. Counting what lies above tells which side holds the wanted
score, and the other one is discarded. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.llm.texts import texts_udf
from donorflow.operators.sequences import running_sums
from donorflow.session import checkpointed

BUCKETS = 10_000
LONGEST = 3
#: Letters and digits stay, A-Z in lower case, and so does everything beyond ASCII; other characters part words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """(number of words, bucket of every run of one to three words)."""
    words = text.translate(LETTERS).split()
    spaced = [b" " + word for word in words]
    sums = list(map(crc32, words))
    runs = [np.array(sums, np.int64)]
    for length in range(1, LONGEST):  # a run's checksum continues that of the run one word shorter
        sums = list(map(crc32, spaced[length:], sums))
        runs.append(np.array(sums, np.int64))
    return len(words), np.concatenate(runs) % BUCKETS


def bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()).to_pylist():
                totals += np.bincount(feature_buckets(value or b"")[1], minlength=BUCKETS)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(totals[held], pa.int64())], ["bucket", "features"])

    counted = docs.select(text).mapInArrow(count, "bucket long, features long")
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():  # at most BUCKETS rows
        totals[row["bucket"]] = row["features"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share in the target over that in the documents, rounded down."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target))) for s, t in zip(documents.tolist(), target.tolist())],
        np.int64,
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on the seed and the key alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def nth_highest(values: DataFrame, n: int, finish: int = 100_000) -> int:
    """The n-th highest of one column of whole numbers without nulls; n counts from 1, equal values count each.

    Once at most `finish` values remain, they are sorted.
    """

    def median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        left = np.concatenate(held) if held else np.zeros(0, np.int64)
        if len(left):
            middle = int(np.partition(left, len(left) // 2)[len(left) // 2])
            yield pa.RecordBatch.from_arrays([pa.array([middle], pa.int64()), pa.array([len(left)], pa.int64())], ["median", "size"])

    left = values.toDF("value")
    size = left.count()
    while size > finish:
        medians = sorted((row["median"], row["size"]) for row in left.mapInArrow(median, "median long, size long").collect())
        reached = np.cumsum([weight for _, weight in medians])
        pivot = medians[int(np.searchsorted(reached, size / 2))][0]
        above, equal = left.agg(F.count_if(F.col("value") > pivot), F.count_if(F.col("value") == pivot)).first()
        if above < n <= above + equal:
            return pivot
        if n <= above:
            left, size = left.where(F.col("value") > pivot), above
        else:
            left, size, n = left.where(F.col("value") < pivot), size - above - equal, n - above - equal
    return left.orderBy(F.desc("value")).offset(n - 1).first()["value"]


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_features, weight, score) of every document; a null text has no words."""
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))

    def weigh(texts: list[bytes]) -> list[tuple]:
        found = map(feature_buckets, texts)
        return [(words, len(buckets), int(gains[buckets].sum())) for words, buckets in found]

    weighed = docs.select(F.col(key).alias("_key"), texts_udf("n_words long, n_features long, weight long", weigh)(text).alias("found"))
    return weighed.select(
        F.col("_key").alias(key), "found.*", (F.col("found.weight") + gumbel_noise(F.col("_key"), seed)).alias("score")
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    key: str = "doc_id", text: str = "text", finish: int = 100_000,
) -> DataFrame:
    """(key, n_features, weight, score, rank) of every document; rank is null unless it is drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn,
    rounded down: those with the highest scores, of equal ones those with the
    smaller key. Keys are whole numbers. Rows that repeat a key count as
    documents of their own; rows without a key come last among equal scores. Other columns
    of `docs` and `target` are not read. Empty tables are fine: without a target,
    features that are rare in the documents gain most.
    """
    scores = checkpointed(score_documents(docs, target, seed, key, text))
    able = F.col("n_words") >= least_words
    candidates = scores.where(able)
    drawn = percent * candidates.count() // 100
    columns = [key, "n_features", "weight", "score"]
    if not drawn:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    lowest = nth_highest(candidates.select("score"), drawn, finish)
    # Of the documents at the lowest score, those with the smallest keys are drawn.
    order = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    above = candidates.where(F.col("score") > lowest).count()
    last = -nth_highest(candidates.where(F.col("score") == lowest).select(-order), drawn - above, finish)
    inside = able & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (order <= last)))
    winners = scores.where(inside).select(*columns, (-F.col("score")).alias("_fall"), order.alias("_order"), F.monotonically_increasing_id().alias("_row"))
    ranked = running_sums(winners, [], ["_fall", "_order", "_row"], {"rank": F.lit(1).cast("long")})
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return scores.where(~inside).select(*columns, F.lit(None).cast("long").alias("rank")).union(ranked.select(*columns, rank.alias("rank")))
