"""Benchmark items that leaked into documents, edited ones included.

Edit distance between word sequences is turned into Hamming distance by the CGK
embedding: a pointer walks over the words, and at each step a random bit,
fixed for the step and the word under the pointer, says whether it moves on.
Two close sequences soon walk in step again after an edit. Locality-sensitive
hashing then samples a few steps of the walk as a key. Walks are short and begin at
every word of the documents and the items, so that a few words left as they were
between two edits are enough, wherever in the item they are. Places of a document
that share a key with an item are verified by their exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.llm.texts import hash_words, texts_udf

MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakRules:
    """What counts as a leak, and how hard to look for it.

    max_edits: edited characters per character of the item. recall: wanted
    chance of finding a leak in which `damaged` of the words are changed (a typo
    changes a whole word, so this is more than max_edits). sampled: steps in a key,
    out of a walk of `steps`. shared_words: part of an item's different words that a leak still has.
    Items of fewer than `min_words` words only match unedited, those of fewer than
    `least_words` not at all, as texts hold them by chance.
    """

    max_edits: float = 0.2
    min_words: int = 5
    least_words: int = 3
    recall: float = 0.99
    damaged: float = 0.5
    sampled: int = 4
    steps: int = 7
    shared_words: float = 0.25
    items_per_pass: int = 5000


MOST_REPETITIONS = 64


def walk_keys(hashes: np.ndarray, starts: np.ndarray, steps: np.ndarray, seed: int,
              known: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(start, key, what was seen after each sampled step) of the walks from all starts.

    known: for each sampled step, which upper 16 bits of a partial key can
    still lead to an item; other walks end there. So do walks that had fewer than
    three different places under their sampled steps: such keys are too common.
    """
    bits = hashes ^ np.uint64(xxhash.xxh64_intdigest(b"walk", seed))
    bits = (bits ^ (bits >> np.uint64(29))) * MIX
    bits ^= bits >> np.uint64(32)
    at, keys, seen = starts.copy(), np.zeros(len(starts), np.uint64), []
    places, before = np.zeros(len(starts), np.int8), np.full(len(starts), -1)
    for step in range(int(steps[-1]) + 1):
        under = bits[at]
        if step == steps[len(seen)]:
            keys = (keys ^ under) * MIX
            keys ^= keys >> np.uint64(31)
            places += at != before
            before = at.copy()
            if known is not None:
                alive = known[len(seen)][keys >> np.uint64(48)]
                starts, at, keys, under = starts[alive], at[alive], keys[alive], under[alive]
                places, before = places[alive], before[alive]
            seen.append(keys)
        at += (under >> np.uint64(step % 64) & np.uint64(1)).astype(at.dtype)
    return starts[places > 2], keys[places > 2], seen


def sampled_steps(rules: LeakRules) -> list[np.ndarray]:
    """The steps in the keys of each repetition; the first one is always in, so that most walks end at once."""
    rng = np.random.default_rng(17)
    draw = lambda: 1 + np.sort(rng.choice(rules.steps - 1, rules.sampled - 1, replace=False))
    return [np.append(0, draw()) for _ in range(MOST_REPETITIONS)]


def repetitions_for(length: int, rules: LeakRules, trials: int = 400) -> int:
    """Repetitions that reach the wanted recall, measured on random items of this many words."""
    rng = np.random.default_rng(length)
    items = rng.integers(1, 1 << 63, (trials, length), np.uint64)
    changed = rng.random((trials, length)).argsort(1) < int(rules.damaged * length)
    copies = np.where(changed, rng.integers(1, 1 << 63, items.shape, np.uint64), items)
    wide = length + rules.steps
    both = [np.pad(words, ((0, 0), (0, rules.steps))).ravel() for words in (items, copies)]
    starts = (np.arange(trials)[:, None] * wide + np.arange(length)).ravel()
    found = np.zeros(trials, bool)
    for seed, steps in enumerate(sampled_steps(rules)):
        (_, ours, _), (places, theirs, _) = (walk_keys(words, starts, steps, seed) for words in both)
        found[places[np.isin(theirs, ours)] // wide] = True
        if found.mean() >= rules.recall:
            return seed + 1
    return MOST_REPETITIONS


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of `length` words."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(length):
        runs = (runs ^ hashes[k : k + count]) * MIX
        runs ^= runs >> np.uint64(31)
    return runs


def edits_within(item: str, text: str, most: int) -> int | None:
    """Fewest edits that turn the item into some part of the text, or None if over `most`.

    Columns of the edit-distance table are held as bits of two integers.
    """
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for char in text:
        match = places.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up), up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & full, right & diagonal & full
        best = min(best, score)
    return best if best <= most else None


class LeakFinder:
    """The items of one pass, with their keys for every repetition."""

    def __init__(self, items: list[tuple[int, str]], rules: LeakRules) -> None:
        self.rules = rules
        split = [(item, text.encode().lower().split()) for item, text in items]
        short = [(item, words) for item, words in split if rules.least_words <= len(words) < rules.min_words]
        split = [(item, words) for item, words in split if len(words) >= rules.min_words]
        self.items = [item for item, _ in split + short]
        self.short: dict[int, dict[int, list[tuple[int, list[bytes]]]]] = {}  # items by length and hash
        for i, (_, words) in enumerate(short, len(split)):
            run = int(run_hashes(hash_words(b" ".join(words))[0], len(words))[0])
            self.short.setdefault(len(words), {}).setdefault(run, []).append((i, words))
        self.lengths = [len(words) for _, words in split]
        self.vocabularies = [set(words) for _, words in split]
        self.texts = [b" ".join(words).decode("utf-8", "replace") for _, words in split]
        self.tables = []
        if not split:
            return
        # Short items need more repetitions; those of about the same length are taken together, and very long ones as one group.
        groups = [max(rules.min_words, int(2 ** (int(4 * math.log2(min(n, 64))) / 4))) for n in self.lengths]
        needed = {length: repetitions_for(length, rules) for length in set(groups)}
        hashes = [hash_words(b" ".join(words))[0] for _, words in split]
        for seed, steps in enumerate(sampled_steps(rules)[: max(needed.values())]):
            own = [i for i, length in enumerate(groups) if needed[length] > seed]
            padded = [np.append(hashes[i], np.zeros(rules.steps, np.uint64)) for i in own]
            begins = np.cumsum([0] + [len(h) for h in padded])
            starts = np.concatenate([begin + np.arange(self.lengths[i]) for begin, i in zip(begins, own)])
            starts, keys, seen = walk_keys(np.concatenate(padded), starts, steps, seed)
            known = []
            for partial in seen:
                known.append(np.zeros(1 << 16, bool))
                known[-1][partial >> np.uint64(48)] = True
            order = np.argsort(keys, kind="stable")
            which = np.searchsorted(begins, starts, "right") - 1
            self.tables.append((steps, seed, known, keys[order], np.array(own)[which][order], (starts - begins[which])[order]))

    def search(self, texts: list[bytes]) -> list[tuple]:
        """For each text, the items found in it and their edits."""
        found: list[tuple] = []
        group, held = [], 0
        for text in texts:
            group.append(text)
            held += len(text)
            if held >= BLOCK_BYTES:
                found += self.search_together(group)
                group, held = [], 0
        return found + self.search_together(group)

    def search_together(self, texts: list[bytes]) -> list[tuple]:
        results: list[dict[int, int]] = [{} for _ in texts]
        joined = b"\n".join(texts).lower()
        hashes, firsts, ends = hash_words(joined)
        if not self.items or not len(hashes):
            return [([], []) for _ in texts]
        borders = np.searchsorted(firsts, np.cumsum([0] + [len(text) + 1 for text in texts]))
        for length, items in self.short.items():
            runs = run_hashes(hashes, length)
            for start in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))):
                which = int(np.searchsorted(borders, start, "right")) - 1
                words = joined[firsts[start] : ends[start + length - 1]].split()
                if start + length <= borders[which + 1]:
                    results[which].update((item, 0) for item, own in items[int(runs[start])] if own == words)
        tried: set[tuple[int, int]] = set()
        for steps, seed, known, keys, entry, offset in self.tables:
            padded = np.concatenate((hashes, np.zeros(steps[-1] + 1, np.uint64)))
            starts, reached, _ = walk_keys(padded, np.arange(len(hashes)), steps, seed, known)
            low, high = np.searchsorted(keys, reached, "left"), np.searchsorted(keys, reached, "right")
            for k in np.flatnonzero(high > low):
                which = int(np.searchsorted(borders, starts[k], "right")) - 1
                for hit in range(low[k], high[k]):
                    item, begin = int(entry[hit]), int(starts[k] - offset[hit])
                    if (item, begin) not in tried and results[which].get(item) != 0:
                        tried.add((item, begin))
                        slack = 2 + math.ceil(self.rules.max_edits * self.lengths[item])
                        first = max(begin - slack, int(borders[which]))
                        last = min(begin + self.lengths[item] + slack, int(borders[which + 1])) - 1
                        edits = self.verify(item, joined[firsts[first] : ends[last]].split())
                        if edits is not None:
                            results[which][item] = min(edits, results[which].get(item, edits))
        return [([self.items[i] for i in sorted(r)], [r[i] for i in sorted(r)]) for r in results]

    def verify(self, item: int, around: list[bytes]) -> int | None:
        """Edits between the item and the best part of these words, or None if they are too many."""
        words, text = self.vocabularies[item], self.texts[item]
        if len(words.intersection(around)) < self.rules.shared_words * len(words):
            return None
        near = b" ".join(around).decode("utf-8", "replace")
        return 0 if text in near else edits_within(text, near, int(self.rules.max_edits * len(text)))


def searches(benchmark: DataFrame, rules: LeakRules, item: str, item_text: str) -> Iterator[Callable[[str], Column]]:
    """For each pass over the benchmark, a column function that gives the items found in a text and their edits."""
    spark = benchmark.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull() & F.col(item).isNotNull()).select(
        F.col(item).cast("long").alias("item"), F.col(item_text).alias("item_text")
    ).distinct()
    passes = max(1, math.ceil(items.count() / rules.items_per_pass))
    for turn in range(passes):
        own = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(passes)) == turn).collect()
        finder = spark.sparkContext.broadcast(LeakFinder(sorted((r["item"], r.item_text) for r in own), rules))
        yield texts_udf("items array<long>, edits array<int>", lambda texts, finder=finder: finder.value.search(texts))


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules(), key: str = "doc_id",
               text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, edits): each benchmark item that occurs in a document, with its edit distance in characters.

    Letter case and white space don't count. The benchmark is the query set: it is
    taken in passes of about `items_per_pass` items, each over all documents. Null
    texts hold nothing. Items of fewer than `min_words` words are only found
    unedited, and those of fewer than `least_words` never. Repeated rows give
    repeated results.
    """
    found = None
    for search in searches(benchmark, rules, item, item_text):
        leaks = docs.select(F.col(key), search(text).alias("_found")).select(
            key, F.explode(F.arrays_zip("_found.items", "_found.edits")).alias("_leak")
        ).select(key, F.col("_leak.items").alias(item), F.col("_leak.edits").alias("edits"))
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules(), text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents in which no benchmark item was found. Each row is judged by its own text, so no key is needed."""
    for search in searches(benchmark, rules, item, item_text):
        docs = docs.where(F.size(search(text)["items"]) == 0)
    return docs
