"""Rows for the text operator tests. All texts are made up, personal data and odd rows included."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table with one row per text; ids count from 0 unless given."""
    ids = columns.get("ids", range(len(texts)))
    sources = columns.get("sources", ["a"] * len(texts))
    langs = columns.get("langs", ["en"] * len(texts))
    rows = [(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in zip(ids, texts, langs, sources)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: A null, an empty, a blank and a one-word text, odd white space, and characters of several bytes.
ODD_TEXTS = [None, "", " \n\t ", "word", "a\x0bb\x0cc\r\nd e", "äö 🙂 \x00 ñ" * 3]
