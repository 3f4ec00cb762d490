"""Near-duplicate documents by SimHash fingerprints, compared around the anchors of a covering code.

A fingerprint has 64 bits. The anchors are the words of a covering code:
every fingerprint lies within the covering radius of its nearest anchor. A
fingerprint within `distance` bits of another therefore lies within radius
plus `distance` of that other's nearest anchor. So each fingerprint is sent to
all anchors that close, and per anchor the fingerprints at home there are
compared with all that were sent. No pair within `distance` is missed.

The code repeats one bit in each of fourteen blocks, eleven of five bits and
three of three, so it has 16,384 anchors and a covering radius of 25. A
fingerprint is sent to about 180 of them at a distance of 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.llm.texts import text_udf
from donorflow.operators.components import connected_components
from donorflow.session import checkpointed, stored

SEED = 42
BLOCKS = (5,) * 11 + (3,) * 3
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, width: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z is lower-cased. With fewer than `width` words the whole sequence is
    the one shingle; without a word the fingerprint is 0. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255):  # as many as a byte can count
        bits = np.unpackbits(hashes[part : part + 255].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(0, dtype=np.uint8)
    set_bits = votes * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index into prints, anchor, at home there) for every anchor within radius plus `distance`.

    Within a block, the code word of the block's majority bit is nearest.
    Taking the other one instead costs the extra distance beyond the block's
    radius; the extras of all blocks together may not exceed `distance`.
    """
    home = np.zeros(len(prints), np.int64)
    extra = np.zeros((len(BLOCKS), len(prints)), np.int64)
    shift = 0
    for b, size in enumerate(BLOCKS):
        ones = np.bitwise_count(prints >> np.uint64(shift) & np.uint64((1 << size) - 1)).astype(np.int64)
        home |= (2 * ones > size).astype(np.int64) << b
        extra[b] = np.maximum(ones, size - ones) - size // 2
        shift += size
    index = [np.arange(len(prints))]
    found, own = [home], [np.ones(len(prints), bool)]
    for flips in range(1, distance + 1):
        for blocks in combinations(range(len(BLOCKS)), flips):
            near = np.flatnonzero(extra[list(blocks)].sum(0) <= distance)
            index.append(near)
            found.append(home[near] ^ sum(1 << b for b in blocks))
            own.append(np.zeros(len(near), bool))
    return np.concatenate(index), np.concatenate(found), np.concatenate(own)


def send_to_anchors(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """For each anchor, the fingerprints at home there and all that were sent there."""
    for batch in batches:
        for start in range(0, len(batch), 8192):
            prints = batch.column(0).to_numpy(zero_copy_only=False)[start : start + 8192].astype(np.int64)
            index, found, own = anchors(prints.view(np.uint64), distance)
            order = np.argsort(found, kind="stable")
            which, first = np.unique(found[order], return_index=True)
            sent, home = prints[index[order]], own[order]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(which, pa.int32()),
                    pa.ListArray.from_arrays(np.append(np.concatenate(([0], np.cumsum(home)))[first], home.sum()).astype(np.int32), pa.array(sent[home])),
                    pa.ListArray.from_arrays(np.append(first, len(sent)).astype(np.int32), pa.array(sent)),
                ],
                names=["anchor", "home", "sent"],
            )


def alike_pieces(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(order, first, last) for each of `distance` + 1 pieces of the bits.

    order[first[i]:last[i]] are the fingerprints whose piece equals that of i. Two
    fingerprints within `distance` bits of each other agree in at least one piece.
    """
    borders = np.linspace(0, 64, distance + 2).astype(int).tolist()
    pieces = []
    for low, high in zip(borders[:-1], borders[1:]):
        piece = prints >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
        order = np.argsort(piece, kind="stable")
        pieces.append((order, np.searchsorted(piece[order], piece, "left"), np.searchsorted(piece[order], piece, "right")))
    return pieces


def compare_at_anchor(group: pa.Table, distance: int) -> pa.Table:
    """Stars of linked fingerprints: `group` names the fingerprint in the middle, `member` all it reaches.

    Starting from a fingerprint at home here, everything within `distance` is
    reached, and from reached ones at home here the search goes on. A star lists
    each fingerprint once, so many close ones don't turn into all their pairs.
    Only fingerprints that agree in a piece of their bits are compared, so the
    work at a full anchor doesn't grow with the square of its fingerprints.
    """
    home = np.unique(group.column("home").combine_chunks().flatten().to_numpy()).view(np.uint64)
    sent = np.unique(group.column("sent").combine_chunks().flatten().to_numpy()).view(np.uint64)
    at_home = np.isin(sent, home, assume_unique=True)
    pieces = alike_pieces(sent, distance)
    alike = sum(last - first for _, first, last in pieces)
    visited, reached = np.zeros(len(sent), bool), np.zeros(len(sent), bool)
    centres, members = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for middle in np.flatnonzero(at_home & (alike > len(pieces))):
        if visited[middle]:
            continue
        visited[middle] = True
        waiting, star = [middle], []
        while waiting:
            at = waiting.pop()
            near = np.concatenate([order[first[at] : last[at]] for order, first, last in pieces])
            near = near[np.bitwise_count(sent[near] ^ sent[at]) <= distance]
            fresh = np.unique(near[~reached[near]])
            reached[fresh] = True
            star.append(fresh)
            onward = fresh[at_home[fresh] & ~visited[fresh]]
            visited[onward] = True
            waiting.extend(onward)
        found = np.concatenate(star)
        reached[found] = False
        if len(found) > 1:
            members.append(sent[found].view(np.int64))
            centres.append(np.full(len(found), sent[middle]).view(np.int64))
    return pa.table({"group": np.concatenate(centres), "member": np.concatenate(members)})


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most `distance`
    bits; component_id is the smallest key that can be reached over such links,
    the document's own included. Only distinct fingerprints are compared, so
    exact copies cost one row. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. Rows with the same key count as one document.
    fingerprint is written as 16 hexadecimal digits.
    """

    def hashed(value: bytes) -> tuple:
        unsigned = fingerprint(value, width)
        return (unsigned - (1 << 64) if unsigned >> 63 else unsigned,)

    prints = checkpointed(
        docs.select(F.col(key).alias("_key"), text_udf("bits long", hashed)(text)["bits"].alias("member"))
    )
    firsts = prints.groupBy("member").agg(F.min("_key").alias("first"))
    spread = firsts.select("member").repartition(F.col("member")).mapInArrow(
        lambda batches: send_to_anchors(batches, distance), "anchor int, home array<long>, sent array<long>"
    )
    stars = spread.groupBy("anchor").applyInArrow(
        lambda group: compare_at_anchor(group, distance), "group long, member long"
    )
    linked = connected_components(stars).join(firsts, "member")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = linked.join(smallest, "component").where("smallest < first").select("member", "smallest")
    # Written down, so that the last join is a plain one, whose most frequent fingerprints Spark can divide among tasks.
    components = checkpointed(
        firsts.join(moved, "member", "left").select("member", F.coalesce("smallest", "first").alias("component_id"))
    )
    return prints.join(components, "member").select(
        F.col("_key").alias(key), F.lpad(F.lower(F.hex("member")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, width: int = 3, distance: int = 3, text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each linked group, the first row stays.

    Rows are numbered and written down first, so that repeated rows and rows without a key are told
    apart as well. All columns of `docs` stay, whatever their names.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    others = near_duplicates(numbered, width, distance, row, text).where(F.col("component_id") != F.col(row))
    return numbered.join(others.select(row), row, "left_anti").select(docs.columns)
