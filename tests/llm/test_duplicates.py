"""Near duplicates, benchmark leaks and repeated passages against brute force."""

import random

import numpy as np
import xxhash

from donorflow.llm import decontamination, repeats, simhash
from tests.llm.helpers import ODD_TEXTS, documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    label = dict(enumerate(range(len(prints))))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("One two THREE four five".split()) + str(rng.randrange(50)) for _ in range(200)) for _ in range(8)]
    texts = ODD_TEXTS + base + [b.replace(f" {b.split()[rng.randrange(1, 199)]} ", " changed ", 1) for b in base * 3]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert {i: r.component_id for i, r in got.items()} == components(prints, 3)


def test_every_close_pair_shares_an_anchor():
    rng = np.random.default_rng(2)
    ours = rng.integers(0, 1 << 63, 300, np.uint64)
    theirs = ours.copy()
    for _ in range(3):
        theirs ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    _, homes, own = simhash.anchors(ours, 3)
    index, found, _ = simhash.anchors(theirs, 3)
    reached = set(zip(index.tolist(), found.tolist()))
    assert all((i, home) in reached for i, home in enumerate(homes[own].tolist()))


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e f", "A b c d e f", None, "", "x y z w v u"]
    left = simhash.keep_one_of_each(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in left) == [0, 2, 4]
    assert simhash.keep_one_of_each(documents(spark, texts).limit(0)).count() == 0


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(60)]
    texts, truth = [], set()
    for i, item in enumerate(items):
        edited = [("zz" if rng.random() < 0.08 else w) for w in item] if i % 2 else item
        texts.append(" ".join([word() for _ in range(rng.randrange(200))] + edited + [word() for _ in range(50)]))
        truth.add((i, i))
    texts += [" ".join(word() for _ in range(300)) for _ in range(60)] + ODD_TEXTS
    rows = [(i, " ".join(item).upper()) for i, item in enumerate(items)] + [(100, None), (101, ""), (102, "a b")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= truth and len(found) >= 0.95 * len(truth)
    assert {pair for pair in truth if pair[0] % 2 == 0} <= found
    in_passes = decontamination.find_leaks(docs, benchmark, decontamination.LeakRules(items_per_pass=20))
    assert {(r.doc_id, r.item_id) for r in in_passes.collect()} >= {pair for pair in truth if pair[0] % 2 == 0}
    kept = {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in found}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_heavily_edited_leaks_are_found():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))

    def replaced(words):
        gone = set(rng.sample(range(len(words)), len(words) // 5))
        return [word() if i in gone else w for i, w in enumerate(words)]

    def mistyped(words):
        wrong = set(rng.sample(range(len(words)), 3 * len(words) // 10))
        return [w[:2] + "z" + w[3:] if i in wrong else w for i, w in enumerate(words)]

    def opening_missing(words):
        return words[18 * len(words) // 100 :]

    for length in (16, 30, 58, 100, 200):
        items = [[word() for _ in range(length)] for _ in range(100)]
        finder = decontamination.LeakFinder([(i, " ".join(item)) for i, item in enumerate(items)], decontamination.LeakRules())
        for edit in (replaced, mistyped, opening_missing):
            texts = [" ".join([word() for _ in range(rng.randrange(40))] + edit(item) + [word() for _ in range(40)]) for item in items]
            accepted = [i for i, text in enumerate(texts) if finder.verify(i, text.encode().split()) is not None]
            found = finder.search([text.encode() for text in texts])
            assert len(accepted) >= 90
            assert sum(i in found[i][0] for i in accepted) >= 0.95 * len(accepted), (length, edit.__name__)


def test_edit_distance_is_exact():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (90, 120))
        assert decontamination.edits_within(item, text, 1000) == plain(item, text)


def covered(documents_):
    """Removed bytes of each document, by looking up every string of 50 bytes."""
    first, result = {}, {}
    for key, text in sorted(documents_):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], key)
    for key, text in documents_:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < key:
                removed[i : i + 50] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate(([0], removed.astype(int)))) == 1))
        result[key] = (len(text), int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes())
    return result


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)  # several chunks and buckets
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 60, 150, 700)]
    texts = ODD_TEXTS + ["a" * 200, "a" * 120, "ab" * 99]
    for _ in range(60):
        parts = [rng.choice(base)[rng.randrange(15) :] if rng.random() < 0.6 else str(rng.random()) for _ in range(rng.randrange(5))]
        texts.append("".join(parts))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert got == covered([(i, (t or "").encode()) for i, t in enumerate(texts)])
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0
    without_keys = documents(spark, ["x" + base[3], base[3], base[3]], ids=[5, None, None])
    got = sorted((r.doc_id is None, r.n_removed) for r in repeats.remove_repeats(without_keys).collect())
    assert got == [(False, 0), (True, len(base[3].encode())), (True, len(base[3].encode()))]


def test_short_items_are_found_unedited():
    items = [(1, "What is a fjord"), (2, "name the capital"), (3, "a fjord"), (4, "What is a river")]
    finder = decontamination.LeakFinder(items, decontamination.LeakRules())
    texts = [b"He asked:  what IS\na fjord", b"what is a", b"fjord or name the capital", b"", b"what is the river"]
    assert [found for found, _ in finder.search(texts)] == [[1], [], [2], [], []]


def test_leaks_with_typos_in_many_words_are_found():
    """One wrong letter in up to 45 % of the words, always within the edit limit."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))

    def mistyped(words, share):
        wrong = set(rng.sample(range(len(words)), int(share * len(words))))
        return [w[:-1] + "z" if i in wrong else w for i, w in enumerate(words)]

    items = [[word() for _ in range(length)] for length in (16, 58, 200) for _ in range(60)]
    finder = decontamination.LeakFinder([(i, " ".join(item)) for i, item in enumerate(items)], decontamination.LeakRules())
    for share in (0.3, 0.45):
        texts = [" ".join([word() for _ in range(40)] + mistyped(item, share) + [word()]).encode() for item in items]
        found = [i in hits for i, (hits, _) in enumerate(finder.search(texts))]
        assert sum(found) >= 0.95 * len(items), share
