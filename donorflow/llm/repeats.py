"""Repeated passages: every byte covered by a string that also starts in a document with a smaller key.

The strings are compared by a distributed difference-cover suffix sort. Sorting
every suffix of a large corpus globally would write many times the corpus, so
the suffixes are first dealt out by content: in every window of WINDOW bytes, the
GRAM bytes with the smallest hash are its marker. Equal windows have equal markers, so

1. each chunk of documents announces its markers, and learns which occur elsewhere too;
2. the windows around those markers, and only they, are sent to the marker's bucket;
3. each bucket sorts its suffixes: sampled triples first, then triples of their
   names, then the remaining suffixes merged in; equal neighbours are repeats;
4. the chunks get back which windows are covered and cut the texts.

A chunk sends equal surroundings of a marker once, so a much-copied passage
costs each bucket one entry per chunk, not one per copy.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, GRAM = 50, 20
RUN = 32  # most windows that are sent together: one bit of a mask for each
CHUNK_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20
NO_KEY = (1 << 63) - 1  # stands for a null key
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def eight_bytes(codes: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    words = codes.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def marked_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(marker, text, first window, windows) of each run of neighbouring windows with one marker."""
    found, start = [], 0
    while start < len(texts):
        stop, held = start, 0
        while stop < len(texts) and (stop == start or held + len(texts[stop]) <= BLOCK_BYTES):
            held += len(texts[stop])
            stop += 1
        if held >= WINDOW:
            lengths = np.array([len(text) for text in texts[start:stop]])
            words = eight_bytes(np.frombuffer(b"".join(texts[start:stop]), np.uint8))
            least = words[:-12] * FIRST
            least ^= least >> np.uint64(29)
            least = (least + words[6:-6]) * SECOND
            least ^= least >> np.uint64(32)
            least = (least + words[12:]) * FIRST
            least ^= least >> np.uint64(29)
            for width in (1, 2, 4, 8, 15):  # least hash of the 31 grams in each window
                least = np.minimum(least[:-width], least[width:])
            places = np.arange(len(least))
            owner = np.repeat(np.arange(len(lengths)), lengths)[: len(least)]
            ends = np.cumsum(lengths)
            whole = places + WINDOW <= ends[owner]
            new = np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])))
            begun = np.maximum.accumulate(np.where(new, places, 0))
            runs = np.flatnonzero((places - begun) % RUN == 0)
            sizes = np.diff(np.append(runs, len(least)))
            runs, sizes = runs[whole[runs]], sizes[whole[runs]]
            first = runs - (ends - lengths)[owner[runs]]
            found.append((least[runs], owner[runs] + start, first, sizes))
        start = stop
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(parts) for parts in zip(*found))


def suffix_order(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted positions in the order of their suffixes, compared over at least WINDOW bytes.

    The positions that are no multiple of three are a difference cover: of any
    two suffixes, both enter the sample after at most two bytes.
    """
    padded = np.concatenate((codes, np.zeros(96, np.uint8)))
    words = eight_bytes(padded)
    sample = np.flatnonzero(np.arange(len(codes) + 3) % 3)

    def ranked(positions: np.ndarray, symbols: np.ndarray, width: int) -> np.ndarray:
        """Names of the triples of symbols at these positions: equal for equal triples, and in their order."""
        triples = [symbols[positions + k * width] for k in range(3)]
        order = np.lexsort(triples[::-1])
        rises = np.zeros(len(order), bool)
        for symbol in triples:
            rises[1:] |= symbol[order[1:]] != symbol[order[:-1]]
        names = np.zeros(len(padded), np.int64)
        names[positions[order]] = 1 + np.cumsum(rises)
        return names

    names = ranked(sample, words, 8)  # 24 bytes
    near = np.unique(np.concatenate((wanted, wanted + 1, wanted + 2)))
    names = ranked(near[near % 3 != 0], names, 24)  # the recursion ends here: 72 bytes are enough
    sampled, rest = wanted[wanted % 3 != 0], wanted[wanted % 3 == 0]
    sampled = sampled[np.argsort(names[sampled], kind="stable")]

    def after_one(positions: np.ndarray) -> np.ndarray:
        return padded[positions].astype(np.int64) << 40 | names[positions + 1]

    def after_two(positions: np.ndarray) -> np.ndarray:
        return padded[positions].astype(np.int64) << 48 | padded[positions + 1].astype(np.int64) << 40 | names[positions + 2]

    rest = rest[np.argsort(after_one(rest), kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(after_one(ones), after_one(rest)) + np.searchsorted(after_two(twos), after_two(rest))
    return np.insert(sampled, before, rest)


def smallest_keys(contexts: list[bytes], keys: np.ndarray) -> np.ndarray:
    """(context, window): the smallest key of all contexts that hold the same window."""
    lengths = np.array([len(context) for context in contexts])
    codes = np.frombuffer(b"".join(contexts), np.uint8)
    windows = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(contexts)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    position = (np.cumsum(lengths) - lengths)[owner] + place
    back = np.zeros(len(codes), np.int64)
    back[position] = np.arange(len(position))
    order = suffix_order(codes, position)
    words = eight_bytes(np.concatenate((codes, np.zeros(8, np.uint8))))
    differs = np.ones(len(order), bool)
    differs[1:] = False
    for k in (0, 8, 16, 24, 32, 40, WINDOW - 8):
        differs[1:] |= words[order[1:] + k] != words[order[:-1] + k]
    window = back[order]
    groups = np.flatnonzero(differs)
    least = np.repeat(np.minimum.reduceat(keys[owner[window]], groups), np.diff(np.append(groups, len(order))))
    result = np.full((len(contexts), RUN), np.iinfo(np.int64).max)
    result[owner[window], place[window]] = least
    return result


def in_order(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Keys and texts of a chunk, by key and text, so that every pass numbers them alike."""
    rows = sorted(zip(table.column("key").to_pylist(), table.column("body").to_pylist()))
    return np.array([key for key, _ in rows], np.int64), [text for _, text in rows]


def by_bucket(markers: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different markers ordered by bucket, the buckets that have some, and the borders between them."""
    different = np.unique(markers)
    different = different[np.argsort(different % np.uint64(buckets), kind="stable")]
    present, first = np.unique(different % np.uint64(buckets), return_index=True)
    return different, present.astype(np.int64), np.append(first, len(different))


def announce(table: pa.Table, buckets: int) -> pa.Table:
    """The chunk's different markers, a row for each bucket."""
    markers, present, borders = by_bucket(marked_runs(in_order(table)[1])[0], buckets)
    chunk = table.column("chunk")[0].as_py()
    parts = [markers[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])]
    return pa.table({"bucket": present, "chunk": np.full(len(present), chunk), "markers": pa.array(parts, pa.binary())})


def find_shared(table: pa.Table) -> pa.Table:
    """For each chunk's markers in a bucket, a bit that tells whether another chunk has the marker too."""
    parts = [np.frombuffer(part, np.uint64) for part in table.column("markers").to_pylist()]
    _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(counts[which] > 1, np.cumsum([len(part) for part in parts])[:-1])
    bits = pa.array([np.packbits(part).tobytes() for part in shared], pa.binary())
    return pa.table({"bucket": table.column("bucket"), "chunk": table.column("chunk"), "shared": bits})


def send_contexts(table: pa.Table, replies: pa.Table, buckets: int) -> Iterator[tuple]:
    """A row for each bucket: surroundings of shared markers, each once, and the runs that have them.

    If an earlier document of the chunk has the same surroundings, the run is known to be covered.
    """
    keys, texts = in_order(table)
    markers, owner, first, sizes = marked_runs(texts)
    different, present, borders = by_bucket(markers, buckets)
    shared = np.zeros(len(different), bool)
    place = {int(bucket): k for k, bucket in enumerate(present)}
    for bucket, bits in zip(replies.column("bucket").to_pylist(), replies.column("shared").to_pylist()):
        a, b = borders[place[bucket]], borders[place[bucket] + 1]
        shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8))[: b - a]
    by_value = np.argsort(different, kind="stable")
    which = by_value[np.searchsorted(different, markers, sorter=by_value)]
    lowest, highest = np.full(len(different), len(texts)), np.full(len(different), -1)
    np.minimum.at(lowest, which, owner)
    np.maximum.at(highest, which, owner)
    hot = np.flatnonzero((shared | (lowest < highest))[which])
    hot = hot[np.argsort(markers[hot] % np.uint64(buckets), kind="stable")]
    own = (markers[hot] % np.uint64(buckets)).astype(np.int64)
    for part in np.split(hot, np.flatnonzero(own[1:] != own[:-1]) + 1) if len(hot) else []:
        seen: dict[bytes, int] = {}
        context, covered, holders = [], [], []
        for text, a, size in zip(owner[part].tolist(), first[part].tolist(), sizes[part].tolist()):
            number = seen.setdefault(texts[text][a : a + size + WINDOW - 1], len(seen))
            if number == len(holders):
                holders.append((keys[text], len(context)))
            context.append(number)
            covered.append((1 << size) - 1 if keys[text] > holders[number][0] else 0)
        packed = (
            b"".join(seen), np.array([len(c) for c in seen], np.uint8), np.array([key for key, _ in holders], np.int64),
            markers[part[[at for _, at in holders]]], np.stack((owner[part], first[part], context, covered)).astype(np.uint32),
        )
        yield int(markers[part[0]] % np.uint64(buckets)), table.column("chunk")[0].as_py(), *[zlib.compress(x, 1) for x in packed]


CONTEXTS = {"bucket": pa.int64(), "chunk": pa.int64()} | dict.fromkeys(("contexts", "lengths", "keys", "markers", "runs"), pa.binary())


def unpacked(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(part), kind) for part in table.column(name).to_pylist()]


def judge(table: pa.Table) -> pa.Table:
    """For every run sent to a bucket, a mask of its windows that a document with a smaller key has too."""
    seen: dict[bytes, int] = {}
    numbers = []
    for part, lengths in zip(table.column("contexts").to_pylist(), unpacked(table, "lengths", np.uint8)):
        joined, ends = zlib.decompress(part), np.cumsum(lengths, dtype=np.int64).tolist()
        numbers.append(np.array([seen.setdefault(joined[a:b], len(seen)) for a, b in zip([0, *ends], ends)]))
    every, keys = np.concatenate(numbers), np.concatenate(unpacked(table, "keys", np.int64))
    least = np.full(len(seen), np.iinfo(np.int64).max)
    np.minimum.at(least, every, keys)
    markers = np.zeros(len(seen), np.uint64)
    markers[every] = np.concatenate(unpacked(table, "markers", np.uint64))
    contexts = list(seen)
    # A marker with one kind of surroundings has nothing to compare: all its windows are alike.
    sizes = np.array([len(context) for context in contexts]) - WINDOW + 1
    windows = np.where(np.arange(RUN) < sizes[:, None], least[:, None], np.iinfo(np.int64).max)
    _, which, counts = np.unique(markers, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(counts[which] > 1)
    if len(mixed):
        windows[mixed] = smallest_keys([contexts[i] for i in mixed], least[mixed])
    masks = ((windows[every] < keys[:, None]).astype(np.uint32) << np.arange(RUN, dtype=np.uint32)).sum(1, dtype=np.uint32)
    found = []
    for runs, own in zip(unpacked(table, "runs", np.uint32), np.split(masks, np.cumsum([len(n) for n in numbers])[:-1])):
        text, first, context, covered = runs.reshape(4, -1)
        mask = covered | own[context]
        found.append(np.stack((text[mask > 0], first[mask > 0], mask[mask > 0])).tobytes())
    return pa.table({"chunk": table.column("chunk"), "covered": pa.array(found, pa.binary())})


def cut(table: pa.Table, judged: pa.Table) -> Iterator[tuple]:
    """(key, bytes, removed bytes, removed runs, kept bytes) of each document."""
    keys, texts = in_order(table)
    runs = [np.frombuffer(part, np.uint32).reshape(3, -1) for part in judged.column("covered").to_pylist()]
    text, first, mask = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.uint32)
    order = np.argsort(text, kind="stable")
    borders = np.searchsorted(text[order], np.arange(len(texts) + 1))
    for i, (key, body) in enumerate(zip(keys.tolist(), texts)):
        own = order[borders[i] : borders[i + 1]]
        if not len(own):
            yield key, len(body), 0, 0, body
            continue
        bits = mask[own][:, None] >> np.arange(RUN, dtype=np.uint32) & np.uint32(1)
        run, offset = np.nonzero(bits)
        change = np.zeros(len(body) + 1, np.int32)
        starts = first[own][run].astype(np.int64) + offset
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
        removed = np.cumsum(change[:-1]) > 0
        kept = np.frombuffer(body, np.uint8)[~removed].tobytes()
        spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
        yield key, len(body), len(body) - len(kept), spans, kept


RESULT = dict.fromkeys(("key", "n_bytes", "n_removed", "n_spans"), pa.int64()) | {"kept": pa.binary()}


def as_table(rows: Iterator[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every document.

    Texts are taken as UTF-8 bytes, a null text as empty. A byte is removed if a
    string of WINDOW bytes around it also starts in a document with a smaller
    key; strings are judged on the input, not on what is left. kept holds the
    remaining bytes, which may break a character. Keys are integers; rows with
    equal keys don't count as each other's repeats. Rows without a key come after all others.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, math.ceil(total / CHUNK_BYTES))
    chunks = docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(parts)).cast("long").alias("chunk"),
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"),
    )

    def sent(table: pa.Table, replies: pa.Table) -> pa.Table:
        return as_table(send_contexts(table, replies, parts), CONTEXTS)

    def finished(table: pa.Table, judged: pa.Table) -> pa.Table:
        return as_table(cut(table, judged), RESULT)

    announced = chunks.groupBy("chunk").applyInArrow(lambda t: announce(t, parts), "bucket long, chunk long, markers binary")
    shared = announced.groupBy("bucket").applyInArrow(find_shared, "bucket long, chunk long, shared binary")
    contexts = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        sent, "bucket long, chunk long, contexts binary, lengths binary, keys binary, markers binary, runs binary"
    )
    judged = contexts.groupBy("bucket").applyInArrow(judge, "chunk long, covered binary")
    result = chunks.groupBy("chunk").cogroup(judged.groupBy("chunk")).applyInArrow(
        finished, "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return result.withColumn("key", F.nullif("key", F.lit(NO_KEY))).withColumnRenamed("key", key)
