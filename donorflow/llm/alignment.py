"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text is
cut into groups, the smallest pieces that both spell out whole. Every token of a group
is linked to every token that the other tokenizer has there. How many documents hold a
pair of ids linked tells which id of one vocabulary stands for which of the other.

Counting takes two passes. The first one tokenizes blocks of documents and writes
down, per block, its distinct pairs and, compressed, which document holds which. Pairs
are counted over all blocks. Each block then gets the counts of its own pairs, so that no task
needs the whole table of pairs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from donorflow.session import new_work_dir

#: How a byte-level vocabulary parts words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that make a block, and ends that are searched for at once.
BLOCK_BYTES, STRIDE = 8 << 20, 1024
#: Groups with more links than this are linked by distinct ids.
WIDE_GROUP = 4096


class ByteVocabulary:
    """A byte-level BPE vocabulary from the JSON text of its file. Special tokens aren't recognised in texts."""

    def __init__(self, source: bytes):
        self.source = source

    def __reduce__(self):
        return ByteVocabulary, (self.source,)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        model = json.loads(self.source)["model"]
        # Printable bytes stand for themselves, the others in turn for the characters from U+0100.
        printable = [b for b in range(33, 256) if chr(b).isprintable()]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        if any(model["vocab"][token] != 256 + n for n, token in enumerate(merged)):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        return {bytes(map(byte_of.get, token)): n for token, n in model["vocab"].items() if n < 256 + len(merged)}

    @cached_property
    def pieces(self) -> list[bytes]:
        return sorted(self.ranks, key=self.ranks.get)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceVocabulary:
    """A sentence-piece vocabulary from the bytes of its model file. It adds the space before a text itself."""

    def __init__(self, source: bytes):
        self.source = source

    def __reduce__(self):
        return PieceVocabulary, (self.source,)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.source)

    @cached_property
    def pieces(self) -> list[bytes]:
        held = self.processor
        names = [held.id_to_piece(n) for n in range(held.get_piece_size())]
        return [bytes([int(name[3:5], 16)]) if held.is_byte(n) else name.replace("▁", " ").encode() for n, name in enumerate(names)]

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(self.processor.encode(text), np.int64)


@lru_cache(maxsize=4)
def opened(kind: Callable, source: bytes) -> ByteVocabulary | PieceVocabulary:
    """One vocabulary for all tasks of a Python process."""
    return kind(source)


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the values that both increasing lists hold, found by galloping.

    The shorter list leads. From where the last search ended, steps through the longer list double until
    they pass the next few values; those are then found by binary search in between.
    """
    at_short, at_long = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    low = 0
    for start in range(0, len(short), STRIDE):
        wanted = short[start : start + STRIDE]
        step = STRIDE
        while low + step < len(long) and long[low + step] < wanted[-1]:
            step *= 2
        window = long[low : low + step + 1]
        place = np.searchsorted(window, wanted)
        hit = np.flatnonzero(window[np.minimum(place, len(window) - 1)] == wanted)
        at_short.append(hit + start)
        at_long.append(place[hit] + low)
        low += min(int(place[-1]), len(window) - 1)
    return np.concatenate(at_short), np.concatenate(at_long)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def linked_pairs(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct pairs of ids, how often each is linked), a pair as (id of a) << 32 | (id of b)."""
    starts_a, starts_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    wide = sizes_a * sizes_b > WIDE_GROUP
    narrow = ~wide
    places_a = runs(starts_a[narrow], sizes_a[narrow])
    widths = np.repeat(sizes_b[narrow], sizes_a[narrow])
    places_b = runs(np.repeat(starts_b[narrow], sizes_a[narrow]), widths)
    found, times = np.unique(np.repeat(a[places_a], widths) << 32 | b[places_b], return_counts=True)
    if not wide.any():
        return found, times
    parts, counts = [found], [times]
    for group in np.flatnonzero(wide):
        ids_a, times_a = np.unique(a[starts_a[group] :][: sizes_a[group]], return_counts=True)
        ids_b, times_b = np.unique(b[starts_b[group] :][: sizes_b[group]], return_counts=True)
        parts.append((ids_a[:, None] << 32 | ids_b).ravel())
        counts.append((times_a[:, None] * times_b).ravel())
    found, place = np.unique(np.concatenate(parts), return_inverse=True)
    times = np.zeros(len(found), np.int64)
    np.add.at(times, place, np.concatenate(counts))
    return found, times


class Aligner:
    """Aligns texts cut by two vocabularies."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.vocabularies = a, b
        self.pieces = np.array(b.pieces, object)
        self.lengths = [np.array([len(piece) for piece in v.pieces], np.int64) for v in (a, b)]
        # Every id as text within a group and at the end of its side of the group, in lines of equal width.
        written = [f"{n}{mark}" for v, last in ((a, "|"), (b, ";")) for n in range(len(v.pieces)) for mark in (",", last)]
        self.written = np.array(written, "S")

    def groups_text(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> bytes:
        """The groups as `a1,a2|b1;a3|b2,b3`."""
        order = np.empty(len(a) + len(b), np.int64)
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        codes_a, codes_b = 2 * a, 2 * (b + len(self.lengths[0]))
        codes_a[ends_a - 1] += 1
        codes_b[ends_b - 1] += 1
        order[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)] = codes_a
        order[np.arange(len(b)) + np.repeat(ends_a, sizes_b)] = codes_b
        return self.written[order].tobytes().replace(b"\0", b"")[:-1]

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """(tokens of a, tokens of b, groups, links, digest of the groups, distinct pairs, how often each is linked).

        A text that is null, empty or not spelt out by both vocabularies has no tokens.
        """
        nothing = np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, 0, "", nothing, nothing
        a, b = (v.encode(text) for v in self.vocabularies)
        if b"".join(self.pieces[b]) != b" " + text.encode():  # bytes merged by the first vocabulary never change
            return 0, 0, 0, 0, "", nothing, nothing
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        if len(a) <= len(b):
            last_a, last_b = common_ends(ends_a, ends_b)
        else:
            last_b, last_a = common_ends(ends_b, ends_a)
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        digest = hashlib.sha256(self.groups_text(a, b, sizes_a, sizes_b)).hexdigest()
        return len(a), len(b), len(sizes_a), int((sizes_a * sizes_b).sum()), digest, *linked_pairs(a, b, sizes_a, sizes_b)


def pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers below 2**32, bytes of the same weight together."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    values = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(values.T).view("<u4").ravel().astype(np.int64)


FIGURES = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")
BLOCKS = (
    "block long, keys array<{key}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, holders array<long>, held binary, steps binary, times binary"
)
RESULT = "{key} {type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def token_groups(
    docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are.

    The vocabularies are given as the contents of their files; each task gets them, a few
    megabytes. n_best counts the links whose pair is held by as many documents as any other pair of the same
    id of the first vocabulary; count_sum adds up, over the links, how many documents
    hold the pair. A text that is null, empty or not spelt out by both vocabularies
    has zeros and an empty digest. Rows that repeat a key count as documents of their own. Other columns of
    `docs` are not read.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    block_schema, result_schema = BLOCKS.format(key=kind), RESULT.format(key=f"`{key}`", type=kind)
    block_fields, result_fields = (to_arrow_schema(_parse_datatype_string(s)) for s in (block_schema, result_schema))
    sources = spark.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))

    def to_block(number: int, rows: list[tuple]) -> pa.RecordBatch:
        keys, *figures, pairs, times = zip(*rows)
        distinct, place, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        packed = pack(np.array([len(p) for p in pairs])), pack(np.diff(place, prepend=0)), pack(np.concatenate(times))
        values = [number, keys, *[list(f) for f in figures], distinct, holders, *packed]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, block_fields)], schema=block_fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(opened(ByteVocabulary, sources.value[0]), opened(PieceVocabulary, sources.value[1]))
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = aligner.align(value.as_py())
                rows.append((name, *found))
                size += 4 * found[0]
                if size >= BLOCK_BYTES:
                    yield to_block(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield to_block(number, rows)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                known = block["known"].values
                counts, place = np.zeros(len(known or ()), np.int64), unpack(block["held"].as_py())
                best = counts.copy()
                if len(counts):
                    at = known.field("place").to_numpy()
                    counts[at], best[at] = known.field("documents").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
                steps = unpack(block["steps"].as_py())
                pair, times = np.cumsum(steps.astype(np.uint32).view(np.int32), dtype=np.int64), unpack(block["times"].as_py())
                ends = np.cumsum(place)
                sums = [np.concatenate(([0], np.cumsum(times * figure[pair]))) for figure in (best, counts)]
                n_best, count_sum = (total[ends] - total[ends - place] for total in sums)
                found = {name: block[name].values for name in FIGURES} | {key: block["keys"].values, "n_best": n_best, "count_sum": count_sum}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[f.name], f.type) if isinstance(found[f.name], np.ndarray) else found[f.name].cast(f.type) for f in result_fields],
                    schema=result_fields,
                )

    folder = new_work_dir(spark, "token-groups")
    docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(cut, block_schema).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    counts = held.groupBy("pair.pairs").agg(F.sum("pair.holders").alias("documents")).withColumn("a", F.shiftright("pairs", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    ranked = counts.join(most, "a").select("pairs", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    known = (
        held.select("block", "place", "pair.pairs").join(ranked, "pairs")
        .groupBy("block").agg(F.collect_list(F.struct("place", "documents", "best")).alias("known"))
    )
    return blocks.drop("pairs", "holders").join(known, "block", "left").mapInArrow(report, result_schema)
