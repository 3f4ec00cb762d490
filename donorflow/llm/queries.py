"""Jobs over a folder of text tables: each applies one operator to its whole table and reports the result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.llm import (
    alignment, chat, decontamination, language, licenses, minhash, mixing, personal_data, quality, repeats, resampling, simhash,
    toxicity,
)

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the documents of fold 2 of 4."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), width=3, distance=3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts, a digest and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs).drop("text", "masked_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of one and a half times all words takes."""
    plan = mixing.plan_mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def formatted_turns(messages: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted text.

    messages: (conv_id, turn, role, text). A row for each conversation, with its
    turns as they are read from the markup and the text that its loss mask selects.
    """
    formatted = chat.format_conversations(messages.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")))
    read = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.clean_documents(docs).drop("text", "clean_text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats documents with smaller ids, and a digest of the rest."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that is a license notice."""
    return licenses.find_licenses(table(spark, data_dir, "documents"), licenses.notice_table(spark))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of fold 1 of 3."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(3) == 1
    learned = docs.where(~held_out)
    languages = language.fit(learned)
    model = toxicity.fit(learned, table(spark, data_dir, "labels").where(~held_out), languages)
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by likeness to the benchmark texts, and the rank of the twentieth part that is drawn."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=5, least_words=20, seed=42)


def shingle_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that have 85 % of their five-word shingles in common."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), similarity=0.85, width=5)


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every document, and how common its token pairs are.

    tokenizers: the folder with the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    vocabularies = [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.token_groups(table(spark, data_dir, "documents"), *vocabularies)
