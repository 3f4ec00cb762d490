"""The whole corpus pipeline on small tables with odd rows. All texts are made up, the personal data too."""

import random

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.helpers import ODD_TEXTS, documents


def prose(rng, words):
    """Sentences on lines of their own, as clean text has them."""
    named = [f"{rng.choice('bcdfghklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}{rng.choice('ndk')}" for _ in range(words)]
    return "\n".join(" ".join(named[at : at + 12]).capitalize() + "." for at in range(0, words, 12))


def test_every_stage_works_on_odd_tables(spark, tmp_path):
    rng = random.Random(41)
    clean = [prose(rng, 240) for _ in range(30)]
    item = prose(rng, 40)
    texts = clean + [clean[0], clean[1], clean[1]] + [prose(rng, 120) + "\n" + item] * 2 + [prose(rng, 200) + "\nWrite to kim.lee@mail.example today, please do so."] + ODD_TEXTS
    ids = list(range(30)) + [0, None, None, 50, None, 51] + [None] * len(ODD_TEXTS)
    docs = documents(spark, texts, ids=ids, sources=[rng.choice(["a", "b", None]) for _ in texts])
    docs.withColumn("size", F.lit("taken")).withColumn("_fields", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.collect()
        assert {"doc_id", "text", "size", "_fields"} <= set(docs.columns) and {(row["size"], row["_fields"]) for row in left[name]} == {("taken", 1)}
    texts_after = {name: [row.text for row in rows] for name, rows in left.items()}
    assert all(text in texts_after["quality rules"] for text in clean)
    assert sorted(t for t in texts_after["near duplicates"] if t in clean) == sorted(clean)
    assert any(item in text for text in texts_after["near duplicates"])
    assert not any(item in text for text in texts_after["benchmark decontamination"])
    assert not any("kim.lee" in text for text in texts_after["personal data"])
    assert sum(len(text.split()) for text in texts_after["source mix"]) > 1.2 * sum(len(text.split()) for text in texts_after["personal data"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left["source mix"])
