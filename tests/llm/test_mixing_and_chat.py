"""Source mixing against a plain apportionment, and exact round trips of chat formatting."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from donorflow.llm import chat, mixing
from tests.llm.helpers import ODD_TEXTS, documents


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    cells = [(g, c, rng.choice([0.0, 1.0, 5.0, rng.random() * 100]), 30 + g) for g in range(12) for c in range(rng.randrange(1, 9))]
    got = {(r.g, r.c): r.given for r in mixing.apportion(spark.createDataFrame(cells, "g long, c long, w double, s long"), ["g"], "c", "w", "s").collect()}
    for g in range(12):
        own = {c: w for h, c, w, _ in cells if h == g}
        seats = dict.fromkeys(own, 0)
        for _ in range(30 + g if any(own.values()) else 0):
            seats[min(own, key=lambda c: (-own[c] / (2 * seats[c] + 1), c))] += 1
        assert {c: got[g, c] for c in own} == seats


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    sources = [rng.choice(["a", "b", "c", None, "ü"]) for _ in range(300)]
    texts = [" ".join("w" * rng.randrange(1, 5) for _ in range(rng.randrange(400))) for _ in sources]
    texts[: len(ODD_TEXTS)] = ODD_TEXTS
    docs = documents(spark, texts, sources=sources)
    plan = mixing.plan_mix(docs, (5, 2, 1)).collect()
    own, taken, target = defaultdict(int), defaultdict(int), {}
    for row in plan:
        source = sources[row.doc_id]
        own[source] += row.size
        taken[source] += row.taken
        target[source] = row.target
        assert row.size == len((texts[row.doc_id] or "").encode().split()) and row.taken <= 2 * row.size
    weights = dict(zip(["a", "b", "c", "ü", None], [5, 2, 1, 5, 2]))
    want, capped = {}, set()
    while True:  # share out, fix what is over its limit, and share out the rest again
        rest = 1.5 * sum(own.values()) - sum(2 * own[s] for s in capped)
        level = rest / sum(w for s, w in weights.items() if s not in capped)
        want = {s: 2 * own[s] if s in capped else level * w for s, w in weights.items()}
        over = {s for s in want if want[s] > 2 * own[s]}
        if not over:
            break
        capped |= over
    assert target == {s: pytest.approx(w) for s, w in want.items()}
    assert all(abs(taken[s] - target[s]) <= 65 for s in own)
    assert sorted(plan) == sorted(mixing.plan_mix(docs, (5, 2, 1)).collect())
    mixed = defaultdict(int)
    for row in mixing.mix_documents(docs, (5, 2, 1)).collect():
        mixed[row.doc_id] += len(row.text.encode().split())
    assert mixed == {r.doc_id: r.taken for r in plan if r.taken}
    assert mixing.plan_mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_conversations_are_read_back_exactly(spark):
    rng = random.Random(3)
    # Control strings of several templates, whole and cut off, as hostile made-up chat turns.
    pieces = ["<|end|>", "<|turn|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "&lt;", "&amp;", "&amp;lt;", "&", "lt;", "&#10;", "\n", "é🙂", "text ", "|", "#91;"]
    rows = []
    for conversation in range(150):
        for turn in range(rng.randrange(1, 6)):
            text = None if rng.random() < 0.05 else "".join(rng.choice(pieces) for _ in range(rng.randrange(8)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "assistant", "odd\nrole<|end|>", None]), text))
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(messages.withColumn("parts", chat.text_parts(F.col("text"))))
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for row in read.collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(text for role, text in own if role == "assistant")


def test_parts_become_placeholders(spark):
    part = "struct<type:string,text:string,ref:string,units:long>"
    rows = [
        (1, 0, "user", [("text", "See </", None, None), ("text", "s> and ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None)]),
        (1, 1, "assistant", [("text", "Fine.", None, None), ("film", None, "c", 3), (None, None, None, None)]),
        (2, 0, "user", None),
        (3, 0, "user", [("text", "a &", None, None), ("text", "lt; b", None, None)]),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{part}>")
    got = {r.conv_id: r for r in chat.format_conversations(messages).collect()}
    assert got[1].formatted == (
        "<|turn|>user\nSee &lt;/s> and <|image|><|audio|><|end|><|turn|>assistant\nFine.<|attachment|><|attachment|><|end|>"
    )
    assert [tuple(a) for a in got[1].attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("film", "c", 0), (None, None, 0)]
    assert got[2].formatted == "<|turn|>user\n<|end|>" and got[2].loss_spans == []
    read = chat.format_conversations(messages.where("conv_id = 3")).select(chat.read_turns(F.col("formatted"))[0]["text"])
    assert read.first()[0] == "a &lt; b"
    assert chat.format_conversations(messages.limit(0)).count() == 0
