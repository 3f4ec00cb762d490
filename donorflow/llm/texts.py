"""Shared pieces of the text operators: applying a function to whole texts, and lower-case word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def texts_udf(schema: str, function: Callable[[list[bytes]], list[tuple]]) -> Callable[[Column | str], Column]:
    """A column function that gives a struct for each text.

    `function` gets a batch of whole texts as UTF-8 bytes (a null text as b"")
    and returns for each a tuple with the fields of `schema`. Texts cross to
    Python in Arrow batches; the row's other columns stay in the JVM.
    """
    fields = to_arrow_schema(T._parse_datatype_string(schema))

    @F.arrow_udf(schema)
    def run(texts: pa.Array) -> pa.Array:
        rows = function([text or b"" for text in texts.cast(pa.large_binary()).to_pylist()])
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, fields)], fields=list(fields)
        )

    return run


def text_udf(schema: str, function: Callable[[bytes], tuple]) -> Callable[[Column | str], Column]:
    """Like texts_udf, for a function of one text."""
    return texts_udf(schema, lambda texts: [function(text) for text in texts])


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns; a column of the same name (in any letter case) is replaced."""
    fields = "_fields"
    while fields in df.columns:
        fields += "_"
    held = df.withColumn(fields, struct)
    added = held.schema[fields].dataType.names
    taken = {name.lower() for name in added}
    kept = [F.col(f"`{name}`") for name in df.columns if name.lower() not in taken]
    return held.select(*kept, *[F.col(fields)[name].alias(name) for name in added])


#: Texts that a model is fitted to at once; with fewer, a part of the texts would teach too little.
FITTED_AT_ONCE = 4000


def in_parts(df: DataFrame, rows: int) -> DataFrame:
    """The rows in partitions of about FITTED_AT_ONCE rows or more."""
    return df.coalesce(max(1, rows // FITTED_AT_ONCE))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list]]:
    """(texts, labels) of FITTED_AT_ONCE rows each, from batches with the columns _text and _label; a null text is b""."""
    texts, labels = [], []
    for batch in batches:
        texts += [text or b"" for text in batch["_text"].cast(pa.large_binary()).to_pylist()]
        labels += batch["_label"].to_pylist()
        if len(labels) >= FITTED_AT_ONCE:
            yield texts, labels
            texts, labels = [], []
    if labels:
        yield texts, labels


def sample_keys(labelled: DataFrame, key: str, label: str, most: Column | int) -> DataFrame:
    """(_key, _label): the keys with the smallest hashes, at most `most` for each label.

    A key counts once, with its smallest label. Rows that can't be among the first
    are dropped by their hash before they are ranked, so no task ranks a whole label.
    """
    keys = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.min(label).alias("_label")
    )
    sizes = keys.groupBy("_label").agg(F.count(F.lit(1)).alias("_size"))
    place = F.xxhash64("_key") / F.lit(2.0**64) + 0.5  # even between 0 and 1
    by_hash = Window.partitionBy("_label").orderBy(F.xxhash64("_key"), "_key")
    near = keys.join(sizes, "_label").where(place * F.col("_size") <= 4 * F.lit(most) + 100)
    return near.withColumn("_place", F.row_number().over(by_hash)).where(F.col("_place") <= F.lit(most)).select("_key", "_label")


def sampled_texts(docs: DataFrame, key: str, text: str, chosen: DataFrame) -> DataFrame:
    """(_key, _label, _text): one text for each chosen key, the smallest if the key is repeated."""
    held = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    return held.groupBy("_key", "_label").agg(F.min("_text").alias("_text"))


BLOCK = 1 << 20
SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
STEP, BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS = [powers(STEP, BLOCK), powers(BACK, BLOCK)]


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(64-bit hash, first byte, end byte) of every word.

    A word's hash is the difference of two running sums over the text, in which
    each byte counts by its place, moved back to the start of the text. Long texts
    are taken in blocks that end between words.
    """
    codes = np.frombuffer(text, np.uint8)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(codes):
        stop = min(begin + BLOCK, len(codes))
        while stop < len(codes) and not SPACES[codes[stop]]:
            stop += 1
        forward, back = POWERS if stop - begin <= BLOCK else (powers(STEP, stop - begin), powers(BACK, stop - begin))
        part = codes[begin:stop]
        inside = np.concatenate(([False], ~SPACES[part], [False]))
        first, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[part] * forward[: len(part)], dtype=np.uint64)))
        hashes.append((sums[end] - sums[first]) * back[first])
        starts.append(first + begin)
        ends.append(end + begin)
        begin = stop
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)
