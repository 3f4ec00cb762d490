"""From raw documents to a training mix: filter, remove copies and benchmark leaks, mask personal data, mix sources.

Each stage takes what the stage before it kept and is written down before the next one starts.
The stages that work on texts in Python set how many rows the session sends there at once, so that
long texts fit into the memory of the workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.llm import decontamination, mixing, personal_data, quality, queries, simhash
from donorflow.session import new_work_dir


#: Rows that go to Python at once; Spark's own 10,000 are meant for short values.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents with another column as their text, and its length."""
    changed = docs.withColumn("text", F.col(text))
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules."""
    bound_batches(spark)
    return with_text(quality.clean_documents(docs).where("kept"), "clean_text", docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    bound_batches(spark)
    return simhash.keep_one_of_each(docs, width=3, distance=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    bound_batches(spark)
    return decontamination.without_leaks(docs, queries.table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    bound_batches(spark)
    return with_text(personal_data.mask_personal_data(docs), "text", docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights."""
    return with_text(mixing.mix_documents(docs, queries.SOURCE_WEIGHTS), "text", docs.columns)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = queries.table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
