"""Near-duplicate documents by word shingles: MinHash signatures joined by Hamming distance, confirmed on full sets.

A document's set holds its distinct shingles. Its signature has 63 values of 16
bits, each the least of the set under another hash, so two signatures
differ in a value about as often as their sets differ. Signatures are split into
nine chunks of seven values. Two signatures that differ in at most 17 values
have, by the pigeonhole principle, a chunk with at most one difference. Leaving out
each value of each chunk in turn therefore gives them a key in common, whichever
value differs. At a similarity of 0.85 that covers 99.5 % of all pairs, and as
differences seldom spread evenly, all but one in 80,000 have such a key.

Sets that share keys, directly or by chains, form a cluster, and full sets are
compared within clusters. A large cluster is cut into blocks of a fixed size, and each
two blocks are compared in a task of their own, so neither the largest group nor
the number of its pairs has to fit anywhere. A task returns only as many
links as are needed to connect what it found connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.llm.simhash import LOWER
from donorflow.llm.texts import BLOCK, hash_words, text_udf
from donorflow.operators.components import connected_components
from donorflow.operators.sequences import running_sums
from donorflow.session import checkpointed, stored

CHUNKS, CHUNK = 9, 7
RANDOM = np.random.default_rng(12)
FACTORS = RANDOM.integers(0, 1 << 63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
KEY_MARKS = RANDOM.integers(0, 1 << 63, (CHUNKS, CHUNK), np.uint64)
PLACES = [np.uint64(factor) for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]
#: Bytes of sets that make a block, and what a set counts besides its shingles.
BLOCK_BYTES, SET_BYTES = 2 << 20, 512


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct runs of `width` words, A-Z in lower case.

    With fewer words the whole sequence is the one run; without a word the set is empty.
    """
    words, _, _ = hash_words(text.translate(LOWER))
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        runs = mix(runs * PLACES[0] + words[place : place + len(runs)] + PLACES[1])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each hash, 16 bits of the least value that it gives a shingle."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    step = BLOCK // len(FACTORS)
    for start in range(0, len(shingles), step):
        least = np.minimum(least, (shingles[start : start + step, None] * FACTORS).min(0))
    return mix(least) & np.uint64(0xFFFF)


def signature_keys(values: np.ndarray) -> np.ndarray:
    """A key for each chunk and each of its values left out."""
    chunks = values.reshape(CHUNKS, CHUNK)
    keys = KEY_MARKS.copy()
    for left_out in range(CHUNK):
        for place in range(CHUNK):
            if place != left_out:
                keys[:, left_out] = mix(keys[:, left_out] * PLACES[0] + chunks[:, place])
    return keys.ravel().view(np.int64)


def describe(text: bytes, width: int) -> tuple:
    shingles = shingle_set(text, width)
    if not len(shingles):
        return 0, b"", []
    return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature_keys(signature(shingles))


def shared_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, one bit for every shingle that several of them hold."""
    shingles, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = holders[column] > 1
    row, column = row[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step, parts = 8192, [np.zeros((len(sets), 1), np.uint64)]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(sets), step), bool)
        held[row[low:high], column[low:high] - start] = True
        parts.append(np.packbits(held[:, : -(-(int(column[high - 1]) - start + 1) // 64) * 64], axis=1).view(np.uint64))
    return np.concatenate(parts, axis=1)


def compare_blocks(group: pa.Table, similarity: float) -> pa.Table:
    """(first, member) for enough similar pairs to connect all that are similar, within a block or between two."""
    members, block = group.column("member").to_numpy(), group.column("block").to_numpy()
    sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in group.column("shingles")]
    sizes, bits = np.array([len(s) for s in sets]), shared_bits(sets)
    within = block.min() == block.max()
    component, links = np.arange(len(sets)), []
    for at in range(len(sets)) if within else np.flatnonzero(block == block.min()):
        others = np.flatnonzero((component != component[at]) & (within | (block != block[at])))
        others = others[np.minimum(sizes[others], sizes[at]) >= similarity * np.maximum(sizes[others], sizes[at]) - 1e-6]
        both = np.bitwise_count(bits[others] & bits[at]).sum(1, dtype=np.int64)
        for other in others[both >= similarity * (sizes[others] + sizes[at] - both) - 1e-6]:
            if component[other] != component[at]:
                component[component == component[other]] = component[at]
                links.append((members[at], members[other]))
    firsts, seconds = zip(*links) if links else ((), ())
    return pa.table({"group": pa.array(firsts, pa.int64()), "member": pa.array(seconds, pa.int64())})


def link_sets(clusters: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(member, component) of all members linked to another one.

    clusters: (member, component), the members that keys connect; sets: (member, shingles).
    """
    sized = sets.select("member", (F.length("shingles") + SET_BYTES).cast("long").alias("bytes"))
    placed = running_sums(clusters.join(sized, "member"), ["component"], ["member"], {"upto": F.col("bytes")})
    blocks = stored(
        placed.select("component", "member", F.floor((F.col("upto") - F.col("bytes")) / BLOCK_BYTES).cast("int").alias("block")), "blocks"
    )
    last = blocks.groupBy("component").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    pairs = blocks.join(last, "component").select("component", "member", "block", other).join(sets, "member").select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "member", "block", "shingles"
    )
    links = stored(
        pairs.groupBy("component", "low", "high").applyInArrow(lambda group: compare_blocks(group, similarity), "group long, member long"), "links"
    )
    return connected_components(links.select("group", F.explode(F.array("group", "member")).alias("member")))


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of `docs`.

    Rows are linked if their sets of `width`-word shingles have at least
    `similarity` of their union in common. component_id is the smallest key
    that can be reached over such links, the row's own included; kept marks the row with
    that key. Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a key are compared by their own texts. Rows without a key
    take the component of their copies, and are kept if none of those has a key.
    Other columns of `docs` are not read.
    """
    own = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    described = text_udf("n_shingles long, digest binary, keys array<long>", lambda value: describe(value, width))
    rows = checkpointed(own.select("_key", described("_text").alias("set")).select("_key", "set.*"))
    classes = checkpointed(
        rows.where("n_shingles > 0").groupBy("digest").agg(F.min("_key").alias("smallest"), F.first("keys").alias("keys"))
        .withColumn("member", F.monotonically_increasing_id())
    )
    keys = classes.select(F.explode("keys").alias("group"), "member")
    firsts = keys.groupBy("group").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    stars = keys.join(firsts, "group").where("first < member").select(F.col("first").alias("group"), "member").distinct()
    stars = stored(stars, "keys")
    clusters = stored(connected_components(stars.select("group", F.explode(F.array("group", "member")).alias("member"))), "clusters")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for member, digest, value in zip(*(column.to_pylist() for column in batch.columns)):
                shingles = shingle_set(value.encode(), width).tobytes()
                if xxhash.xxh3_128_digest(shingles) == digest:  # not another text with the same key
                    yield pa.RecordBatch.from_pydict({"member": [member], "shingles": pa.array([shingles], pa.binary())})

    wanted = classes.join(clusters, "member").select("member", "digest", "smallest")
    texts = own.where(F.col("_text").isNotNull()).join(wanted, F.col("_key").eqNullSafe(F.col("smallest")))
    sets = texts.select("member", "digest", "_text").mapInArrow(full_sets, "member long, shingles binary")
    sets = stored(sets.dropDuplicates(["member"]), "sets")

    linked = link_sets(clusters, sets, similarity).join(classes.select("member", "digest", "smallest"), "member")
    least = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    moved = linked.join(least, "component").select("digest", "component_id")
    components = checkpointed(
        classes.join(moved, "digest", "left").select("digest", F.coalesce("component_id", "smallest").alias("component_id"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_key"))
    return rows.join(components, "digest", "left").select(
        F.col("_key").alias(key), "n_shingles", component.alias("component_id"), F.col("_key").eqNullSafe(component).alias("kept")
    )
