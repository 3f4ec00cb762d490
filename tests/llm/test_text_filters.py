"""Quality rules, languages, toxicity, personal data and licenses against brute force and invented texts."""

import hashlib
import random
import re
import time

import pytest

from donorflow.llm import language, licenses, personal_data, quality, toxicity
from donorflow.llm import texts as texts_module
from tests.llm.helpers import ODD_TEXTS, documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["\n".join(" ".join(rng.choice("ab c# d|e f* g".split()) for _ in range(rng.randrange(9)))
                                   for _ in range(rng.randrange(12))) for _ in range(60)]
    got = by_id(quality.clean_documents(documents(spark, texts)))
    for i, text in enumerate(texts):
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n")]
        again = sum(bool(WORDS.search(line)) and line in lines[:k] for k, line in enumerate(lines))
        row = got[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_prose_stays_and_noise_goes(spark):
    rng = random.Random(4)
    prose = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) + "." for _ in range(8)]
    menu = " | ".join(f"Item{i}" for i in range(60))
    texts = ["\n".join(prose), menu, "\n".join(prose + ["Home", "All rights reserved.", menu[:60]]), "\n".join(prose[:3] + [menu])]
    got = by_id(quality.clean_documents(documents(spark, texts).withColumnRenamed("n_chars", "Kept")))
    assert [got[i].kept for i in range(4)] == [True, False, True, False]
    assert got[0].clean_text == got[2].clean_text == texts[0]


def sentences(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n))


def test_languages_are_learned(spark):
    rng = random.Random(5)
    syllables = {"xa": ["ba", "lo", "mi", "ñu"], "xb": ["str", "ung", "ei", "ß"]}
    langs = [lang for _ in range(60) for lang in syllables]
    docs = documents(spark, [sentences(rng, syllables[lang], 30) for lang in langs], langs=langs)
    model = language.fit(docs.where("doc_id < 80"))
    got = by_id(language.identify(docs.where("doc_id >= 80"), model))
    assert all(got[i].lang_pred == langs[i] and 0.5 < got[i].score <= 1 for i in range(80, 120))
    odd = by_id(language.identify(documents(spark, [None, "", "12 34!", "balomi"]), model))
    assert [(odd[i].lang_pred, odd[i].score, odd[i].accepted) for i in range(3)] == [("und", 0.0, False)] * 3
    assert odd[3].lang_pred == "xa"
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        words = sentences(rng, ["ba", "lo", "mi", "ku", "re", "so"], 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["badword", "worseword"])  # stands for an insult
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, texts)
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 300"), labelled.where("doc_id < 300"), language.fit(docs.where("doc_id < 300")))
    got = by_id(toxicity.score_toxicity(docs, model))
    wrong = [i for i in range(300, 400) if got[i].predicted != labels[i][1]]
    assert len(wrong) <= 2
    odd = by_id(toxicity.score_toxicity(documents(spark, ODD_TEXTS), model))
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in odd.values())


def expected_spans(text):
    """The patterns as plain regular expressions."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub(r"\D", "", m[0])]
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        found += [("card", *m.span())] if 16 <= len(digits) <= 19 and total % 10 == 0 else []
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return found


def test_patterns_match_plain_expressions(spark):
    rng = random.Random(7)
    pieces = ["a.b@c.d", "x@y", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", "5", ".", " ", "-", "é", "1.2.3.4.5"]
    texts = ODD_TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(400)]
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    for i, text in enumerate(texts):
        spans = expected_spans(text or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text
        assert got[i].n_card == sum(k == "card" for k, *_ in spans)
        assert set(filter(None, written.split(","))) <= set(got[i].spans.split(","))


def test_repeated_mentions_share_their_label(spark):
    text = "Call +1 (555) 010-9999 today.\n" + "Filler words. " * 200 + "Or 555-010-9999, code 1234567. Mail a@b.example, a (at) b.example."
    docs = documents(spark, [text, "only 555-010-9999 here", None])
    got = by_id(personal_data.find_personal_data(docs))
    assert [s.split(":")[0] for s in got[0].spans.split(",")] == ["email", "email", "phone", "phone"]
    assert got[1].spans == ""
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[0].text.endswith("Or <PHONE>, code 1234567. Mail <EMAIL>, <EMAIL>.") and masked[2].text is None


def test_loose_mentions_have_evidence_of_their_own(spark):
    texts = ["Write to jane (at) example [dot] org.", "Phone: 555 010 1234", "(555) 010-1234", "order 5550101234", "bob @ noon",
             "In 2024-01-02 10:30 nothing happened."]
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert [got[i].spans for i in range(6)] == ["email:9:36", "phone:7:19", "phone:0:14", "", "", ""]


def test_long_words_take_linear_time():
    for text in ("a" * 1_000_000 + " a@b.example", "a@" * 300_000, "a.b" * 300_000, "5" * 500_000, "+1 " + "a(at)" * 100_000):
        began = time.perf_counter()
        personal_data.inspect(text.encode())
        assert time.perf_counter() - began < 10


def test_fitting_samples_stay_bounded_if_keys_repeat(spark):
    docs = documents(spark, ["some words here"] * 500, ids=[1] * 300 + list(range(2, 202)))
    chosen = texts_module.sample_keys(docs, "doc_id", "lang", 20)
    assert chosen.count() == 20
    assert texts_module.sampled_texts(docs, "doc_id", "text", chosen).count() == 20
    assert texts_module.sampled_texts(docs, "doc_id", "text", texts_module.sample_keys(docs.where("doc_id = 1"), "doc_id", "lang", 20)).count() == 1


def test_license_lines_match_brute_force(spark):
    notices = dict((notice, name) for name, notice in licenses.NOTICES)
    texts = ODD_TEXTS + ["some text\n" + notice.upper() + "\nmore" for notice in notices] + ["Licensed under the Apache License", "the MIT License"]
    got = {(r.doc_id, r.line): (r.license, r.similarity) for r in licenses.find_licenses(documents(spark, texts), licenses.notice_table(spark)).collect()}

    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    want = {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            own = pairs(line)
            scores = [(-2 * len(own & pairs(notice)) / max(1, len(own) + len(pairs(notice))), name) for notice, name in notices.items()]
            if -min(scores)[0] >= 0.8:
                want[i, n] = (min(scores)[1], -min(scores)[0])
    assert got == {k: (name, pytest.approx(score)) for k, (name, score) in want.items()}
    assert len(got) >= len(notices)


def test_license_notices_are_found_anywhere_in_a_text(spark):
    full = dict(licenses.known_notices()[len(licenses.NOTICES) :])
    mit, bsd = full["MIT"], full["BSD-3-Clause"].replace("the copyright holder nor", "Jane Doe nor")
    texts = [
        "Copyright 2024 Jane Doe. Licensed under the MIT License.",
        "First line.\nThis work is licensed under the\nGNU General Public License, version 3.\nMore.",
        "word " * 300 + "Released under the MIT License. " + "other " * 300 + "Licensed under CC BY-NC 4.0. " + "end " * 50,
        "Copyright (c) 2024 Jane Doe\n\n" + mit + "\nint main() {}",
        " ".join(bsd.split()),
        full["BSD-2-Clause"],
        "Licensed under the MIT License\n" * 3,
        full["AGPL-3.0"],
        "A license to use the software is granted under the terms of the seller.",
    ]
    got = {}
    for r in licenses.find_licenses(documents(spark, texts), licenses.notice_table(spark)).collect():
        got.setdefault(r.doc_id, []).append((r.line, r.license))
    assert {i: sorted(found) for i, found in got.items()} == {
        0: [(0, "MIT")], 1: [(1, "GPL-3.0")], 2: [(0, "CC-BY-NC-4.0"), (0, "MIT")], 3: [(2, "MIT")], 4: [(0, "BSD-3-Clause")],
        5: [(0, "BSD-2-Clause")], 6: [(0, "MIT"), (1, "MIT"), (2, "MIT")], 7: [(0, "AGPL-3.0")],
    }


def test_classifiers_learn_from_every_text(spark):
    """Each rare word is in a few texts only, so a model that skips texts would miss some of them."""
    rng = random.Random(12)
    common = ["ba", "lo", "mi", "ku", "re", "so"]
    insults = ["".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(120)]  # made up for the test
    texts, labels = [], []
    for i in range(9000):
        words = sentences(rng, common, 12).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = insults[i // 4 % len(insults)]
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs, labelled = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, labelled, language.fit(docs))
    known = {int(bucket) for bucket in model.network.buckets}
    assert {int(toxicity.word_ids(word.encode(), toxicity.WordRows())[2]) for word in insults} <= known
    got = by_id(toxicity.score_toxicity(documents(spark, [f"ba lo mi {word} ku re" for word in insults] + ["ba lo mi so ku re"]), model))
    assert sum(got[i].predicted for i in range(len(insults))) >= 0.95 * len(insults) and not got[len(insults)].predicted
