"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Each source's documents are spread over shards and laid end to end in a seeded
order. Blocks are apportioned to the sources, and each source's blocks to its
shards, by highest quotients. A shard's blocks are then a run of whole passes
over its documents and a rest from a seeded starting point, so that at most
a few documents are cut. Everything but the two joins works on one row per source or shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorflow.llm.texts import WORD
from donorflow.operators.lookup import bounded_rows
from donorflow.session import checkpointed

SHARD_DOCUMENTS = 20_000
#: Sources up to which their quotas are sent to every task.
MOST_SENT_SOURCES = 100_000


def apportion(cells: DataFrame, within: list[str], cell: str, weight: str, seats: str) -> DataFrame:
    """Add `given`: whole seats of each cell, by the Sainte-Laguë method within each group.

    `seats` holds the group's number of seats on each of its rows. Successive seats
    of a cell have the quotients weight / 1, weight / 3, weight / 5 and so on; the
    group's highest quotients win, ties going to the smaller cell. A cell's result
    lies near its exact share, by half the number of cells times its share of
    the weight and a half seat more, so only quotients in that range are ranked.
    """
    group = Window.partitionBy(*within)
    share = F.col(weight) / F.nullif(F.sum(weight).over(group), F.lit(0.0))
    ranged = cells.withColumn("_share", F.coalesce(share, F.lit(0.0))).withColumn("_cells", F.count(F.lit(1)).over(group))
    exact, spread = F.col(seats) * F.col("_share"), F.col("_cells") / 2 * F.col("_share") + 0.5
    ranged = ranged.withColumn("_sure", F.greatest(F.lit(0), F.floor(exact - spread)).cast("long"))
    place = F.row_number().over(group.orderBy(F.desc("_quotient"), cell))
    contested = (
        ranged.where("_share > 0")
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.ceil(exact + spread).cast("long") + 1)))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") - 1))
        .withColumn("_place", place)
        .where("_place <= _open")
        .groupBy(*within, cell)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return (
        ranged.join(contested, [*within, cell], "left")
        .withColumn("given", F.col("_sure") + F.coalesce("_won", F.lit(0)))
        .drop("_share", "_cells", "_sure", "_won")
    )


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add `target`: words wanted from each source, `share` times all words in total.

    Targets follow the weights but stop at `most` times the source's words; what
    is over goes to the other sources by weight. That is one common level of
    words per weight, found by filling the sources in the order in which they reach their limit.
    """
    whole = Window.partitionBy()
    filled = whole.orderBy("_full_at", "_source").rowsBetween(Window.unboundedPreceding, -1)
    levels = sources.withColumn("_limit", F.col("source_size") * most).withColumn("_full_at", F.col("_limit") / F.col("weight"))
    used, used_weight = F.coalesce(F.sum("_limit").over(filled), F.lit(0.0)), F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = (F.sum("source_size").over(whole) * share - used) / (F.sum("weight").over(whole) - used_weight)
    common = F.min_by("_level", F.when(F.col("_level") <= F.col("_full_at"), F.col("_full_at"))).over(whole)
    return (
        levels.withColumn("_level", level)
        .withColumn("_common", common)
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_common") * F.col("weight"), F.col("_limit"))))
        .drop("_limit", "_full_at", "_level", "_common")
    )


def null_safe(source: Column) -> Column:
    """A join key that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the weights in turn, over the sources in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select("source", F.get(turn, place % len(weights)).alias("weight"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] | DataFrame, share: float = 1.5, most: float = 2.0,
             block_words: int = 64, seed: int = 1, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(key, size, source_size, target, taken, passes, pieces) for every document.

    weights: a table (source, weight) with positive weights for every source,
    or numbers that the sources take in turn, in code point order with null last.
    size counts the text's words, none for a null text. taken counts the words that the
    mix takes: the whole text `passes` times, and the pieces [first, last) of its words
    once. A source's taken words differ from its target by about half a block; no
    document is taken more than `most` times. Runs with the same seed agree.
    """
    words = F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0))
    sized = checkpointed(
        docs.select(
            F.col(key).alias("_key"), F.col(source).alias("source"), null_safe(F.col(source)).alias("_source"),
            F.when(F.col(text).isNull(), 0).otherwise(words).cast("long").alias("size"),
        )
    )
    sources = sized.groupBy("_source", "source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_documents"))
    weighted = weights if isinstance(weights, DataFrame) else cycled_weights(sources, weights)
    weighted = weighted.select(null_safe(F.col("source")).alias("_source"), F.col("weight").cast("double"))
    targets = source_targets(sources.join(weighted, "_source"), share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = checkpointed(
        apportion(targets.withColumn("_all", F.lit(0)).withColumn("_seats", blocks), ["_all"], "_source", "target", "_seats")
        .withColumn("_shards", F.ceil(F.col("_documents") / SHARD_DOCUMENTS).cast("long"))
        .select("_source", "source_size", "target", "_shards", F.col("given").alias("_blocks"))
    )
    if bounded_rows(quotas, MOST_SENT_SOURCES) is not None:
        quotas = F.broadcast(quotas)  # a large source's documents then stay where they are
    place = F.xxhash64(F.lit(seed), "_key", "size")
    spread = sized.join(quotas, "_source").withColumn("_order", place).withColumn("_shard", F.pmod(place, "_shards"))
    shards = spread.groupBy("_source", "_shard", "_blocks").agg(F.sum("size").cast("double").alias("_length"))
    # Written down, so that documents are dealt out by source and shard, not by the source alone as the quotas are.
    shard_quotas = checkpointed(
        apportion(shards, ["_source"], "_shard", "_length", "_blocks").select(
            "_source", "_shard", "_length",
            F.least(F.col("given") * block_words, F.floor(F.col("_length") * most)).cast("long").alias("_wanted"),
        )
    )
    line = Window.partitionBy("_source", "_shard").orderBy("_order", "_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    length = F.greatest(F.col("_length").cast("long"), F.lit(1))
    placed = (
        spread.withColumn("_from", F.coalesce(F.sum("size").over(line), F.lit(0)))
        .join(shard_quotas, ["_source", "_shard"])
        .withColumn("passes", F.floor(F.col("_wanted") / length).cast("int"))
        .withColumn("_rest", F.col("_wanted") - F.col("passes") * length)
        .withColumn("_start", F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), length))
    )
    # The rest runs from the start to the end of the line, and on from the line's beginning.
    runs = [
        (F.lit(0), F.greatest(F.lit(0), F.col("_start") + F.col("_rest") - length)),
        (F.col("_start"), F.least(length, F.col("_start") + F.col("_rest"))),
    ]
    cut = [
        F.struct(
            F.greatest(first - F.col("_from"), F.lit(0)).alias("first"),
            F.least(last - F.col("_from"), F.col("size")).alias("last"),
        )
        for first, last in runs
    ]
    pieces = F.filter(F.array(*cut), lambda piece: piece["first"] < piece["last"])
    return placed.withColumn("pieces", pieces).select(
        F.col("_key").alias(key), "size", "source_size", "target",
        (F.col("passes") * F.col("size")
         + F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece["last"] - piece["first"])).alias("taken"),
        "passes", "pieces",
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] | DataFrame, key: str = "doc_id", text: str = "text",
                  **options) -> DataFrame:
    """The mixed documents: a row for each pass over a document and for each piece of one.

    A piece's text is cut between words. Documents of which nothing is taken are
    left out. Rows that repeat a key are taken alike, by the plan of the shortest one. All columns of
    `docs` stay, whatever their names. Options are those of plan_mix.
    """
    plan = plan_mix(docs, weights, key=key, text=text, **options)
    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last"))
    parts = F.struct("size", F.concat(F.array_repeat(whole, F.col("passes")), "pieces").alias("parts"))
    copies = plan.where("taken > 0").groupBy(F.col(key).alias("_key")).agg(F.min(parts).alias("_plan"))
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.array_join(F.slice(words, F.col("_part.first") + 1, F.col("_part.last") - F.col("_part.first")), "")
    is_whole = (F.col("_part.first") == 0) & (F.col("_part.last") == F.col("_plan.size"))
    return (
        docs.join(copies, F.col(key).eqNullSafe(F.col("_key")))
        .withColumn("_part", F.explode("_plan.parts"))
        .withColumn(text, F.when(is_whole, F.col(text)).otherwise(part))
        .select(docs.columns)
    )
