"""Token groups against a plain comparison of byte ranges. All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from donorflow.llm import alignment
from tests.llm.helpers import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


def vocabularies(folder):
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups(folder, texts):
    """[(ids of a, ids of b) for each group] of each text, from the tokenizers' own libraries."""
    first = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    a_bytes = {n: piece for piece, n in alignment.ByteVocabulary(vocabularies(folder)[0]).ranks.items()}
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        names = [second.id_to_piece(n) for n in b]
        b_bytes = [bytes([int(n[1:-1], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(b_bytes) != whole or b"".join(a_bytes[n] for n in a) != whole:
            found.append([])
            continue
        ends = [{}, {}]
        for side, (ids, pieces) in enumerate(((a, [a_bytes[n] for n in a]), (b, b_bytes))):
            at = 0
            for place, piece in enumerate(pieces):
                at += len(piece)
                ends[side][at] = place + 1
        cuts = [(0, 0)] + [(ends[0][at], ends[1][at]) for at in sorted(ends[0].keys() & ends[1].keys())]
        found.append([(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])])
    return found


def expected(folder, texts):
    per_text = groups(folder, texts)
    links = [[(x, y) for a, b in found for x in a for y in b] for found in per_text]
    holders, best = Counter(pair for found in links for pair in set(found)), defaultdict(int)
    for (x, _), count in holders.items():
        best[x] = max(best[x], count)
    rows = set()
    for key, (found, pairs) in enumerate(zip(per_text, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        rows.add((
            key, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(pairs),
            sum(holders[p] == best[p[0]] for p in pairs), sum(holders[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    return rows


def test_equals_plain_comparison(spark, folder, monkeypatch):
    rng = random.Random(6)
    words = ["naïve", "co-operate", "12345", "it's", "</s>", "<|endoftext|>", "  ", "\n\n", "数据", "🙂", "straße", "THE", "thing,", "\t"]
    texts = ODD_TEXTS + ["▁ marks a space", " " * 700 + "x", "ab" * 5000, "<s>", "\x1c \x85"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)  # so that there are many blocks
    docs = documents(spark, texts).withColumn("pairs", F.lit(1)).withColumn("n_a", F.lit("taken")).repartition(3)
    found = alignment.token_groups(docs, *vocabularies(folder))
    assert {tuple(row) for row in found.collect()} == expected(folder, texts)


def test_common_ends():
    rng = np.random.default_rng(7)
    for sizes in ((0, 5), (1, 9000), (50, 60), (5000, 9000)):
        short, long = (np.unique(rng.integers(0, 20_000, size)) for size in sizes)
        at_short, at_long = alignment.common_ends(short, long)
        assert short[at_short].tolist() == long[at_long].tolist() == np.intersect1d(short, long).tolist()


def test_wide_groups_are_linked_alike(monkeypatch):
    rng = np.random.default_rng(8)
    sizes_a, sizes_b = rng.integers(1, 9, 40), rng.integers(1, 9, 40)
    a, b = rng.integers(0, 5, sizes_a.sum()), rng.integers(0, 5, sizes_b.sum())
    plain = alignment.linked_pairs(a, b, sizes_a, sizes_b)
    monkeypatch.setattr(alignment, "WIDE_GROUP", 20)
    assert all((x == y).all() for x, y in zip(plain, alignment.linked_pairs(a, b, sizes_a, sizes_b)))


def test_repeated_rows_missing_keys_and_empty_tables(spark, folder):
    docs = documents(spark, ["same text", "same text", None], ids=[1, 1, None])
    rows = alignment.token_groups(docs, *vocabularies(folder)).collect()
    assert sorted((row["doc_id"] or 0, row["n_links"], row["count_sum"]) for row in rows) == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]
    assert alignment.token_groups(documents(spark, []), *vocabularies(folder)).count() == 0
