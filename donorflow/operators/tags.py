"""Tag lists: mapping to the common vocabulary, exploding and counting.

The mapping is a lookup. When its size is checked to be small it is applied
inside each row as a map literal, so rewriting the tags of every record needs
no shuffle at all. A mapping above the limit is joined to the exploded tag
pieces instead and the lists are rebuilt per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorflow.functions import strip
from donorflow.operators.lookup import bounded_rows
from donorflow.session import stored
from donorflow.settings import DEFAULT_RULES, Rules

# Largest mapping applied as an in-row map literal.
MAX_INLINE_MAPPING = 10_000


def load_tag_mapping(tag_mapping: DataFrame) -> DataFrame:
    """One stripped target per stripped name; the highest row_seq wins."""
    return (
        tag_mapping.where(F.col("name").isNotNull() & F.col("mapped_name").isNotNull())
        .select("row_seq", strip(F.col("name")).alias("name"), strip(F.col("mapped_name")).alias("mapped_name"))
        .groupBy("name")
        .agg(F.max_by("mapped_name", "row_seq").alias("mapped_name"))
    )


def tag_pieces(tags: Column) -> Column:
    """Split on every ',' and strip each piece; empty pieces stay as ''."""
    return F.transform(F.split(tags, ","), lambda t: strip(t))


def _finish(pieces: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(pieces)), ", ")


def canonical_tags(records: DataFrame, mapping: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the tags column by its canonical text.

    Split, strip, map one hop (exact, case-sensitive), deduplicate, sort by
    code point and join with ', '. Null tags stay null. Records must carry a
    unique row_seq.
    """
    size = bounded_rows(mapping, MAX_INLINE_MAPPING)
    if size == 0:
        return records.withColumn("tags", _finish(tag_pieces(F.col("tags"))))
    if size is not None:
        pairs = mapping.select("name", "mapped_name").collect()
        lookup = F.create_map(*[F.lit(v) for p in pairs for v in (p["name"], p["mapped_name"])])
        mapped = F.transform(
            tag_pieces(F.col("tags")), lambda t: F.coalesce(F.try_element_at(lookup, t), t)
        )
        return records.withColumn("tags", _finish(mapped))
    # Large mapping: join it to one row per piece, then rebuild each list.
    pieces = records.select("row_seq", F.explode(tag_pieces(F.col("tags"))).alias("piece"))
    joined = pieces.join(
        mapping,
        F.col("piece") == F.col("name"),
        "left",
    )
    rebuilt = joined.groupBy("row_seq").agg(
        _finish(F.collect_set(F.coalesce(F.col("mapped_name"), F.col("piece")))).alias("_tags")
    )
    return (
        records.join(rebuilt, "row_seq", "left")
        .withColumn("tags", F.when(F.col("tags").isNotNull(), F.col("_tags")))
        .drop("_tags")
    )


def explode_tags(canonical: DataFrame) -> DataFrame:
    """One row per piece of the canonical text split on ', ', with a 1-based pos."""
    return canonical.where(F.col("tags").isNotNull()).select(
        "row_seq",
        "patron_id",
        F.posexplode(F.split(F.col("tags"), ", ")).alias("pos", "tag"),
    ).select("row_seq", (F.col("pos") + 1).alias("pos"), "patron_id", "tag")


def count_tags(canonical: DataFrame) -> DataFrame:
    """Pieces per tag, ordered by count descending then tag by code point."""
    return (
        canonical.where(F.col("tags").isNotNull())
        .select(F.explode(F.split(F.col("tags"), ", ")).alias("tag_name"))
        .groupBy("tag_name")
        .agg(F.count(F.lit(1)).alias("tag_count"))
        .orderBy(F.desc("tag_count"), F.asc("tag_name"))
    )


def unmapped_tags(records: DataFrame, mapping: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stripped pieces that no mapping name covers, with uses and records."""
    pieces = records.where(F.col("tags").isNotNull()).select(
        "row_seq", F.explode(tag_pieces(F.col("tags"))).alias("tag")
    )
    names = mapping.select(F.col("name").alias("tag"))
    per_record = pieces.join(names, "tag", "left_anti").groupBy("tag", "row_seq").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("uses"), F.count(F.lit(1)).alias("records")
    )


def mapping_conflicts(tag_mapping: DataFrame) -> DataFrame:
    """Mapping rows that are overridden, chained, empty or padded; one row per problem."""
    rows = tag_mapping.where(F.col("name").isNotNull() & F.col("mapped_name").isNotNull()).select(
        "row_seq",
        strip(F.col("name")).alias("name"),
        strip(F.col("mapped_name")).alias("mapped_name"),
        ((strip(F.col("name")) != F.col("name")) | (strip(F.col("mapped_name")) != F.col("mapped_name"))).alias(
            "padded"
        ),
    )
    by_name = Window.partitionBy("name")
    flagged = rows.withColumn("overridden", F.max("row_seq").over(by_name) > F.col("row_seq"))
    other = rows.select(F.col("row_seq").alias("o_seq"), F.col("name").alias("o_name"))
    chained = flagged.join(
        other,
        (F.col("mapped_name") == F.col("o_name")) & (F.col("row_seq") != F.col("o_seq")),
        "left_semi",
    ).select("row_seq", F.lit(True).alias("chained"))
    full = flagged.join(chained, "row_seq", "left").withColumn("chained", F.coalesce("chained", F.lit(False)))
    problems = F.array_compact(
        F.array(
            F.when(F.col("overridden"), F.lit("overridden")),
            F.when(F.col("chained"), F.lit("chained")),
            F.when(F.col("mapped_name") == F.lit(""), F.lit("empty_target")),
            F.when(F.col("padded"), F.lit("padded")),
        )
    )
    return full.select("row_seq", F.explode(problems).alias("problem"), "name", "mapped_name")


def _follow(pointers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow pointers to where they end; (arrived, lost) with the way of each name.

    pointers: (name, next, hops), a name that points to itself being an end. Every round
    replaces each pointer by its target's, which doubles the way, so the number of rounds is the
    logarithm of the longest chain. When a round brings nobody to an end, whoever
    is left runs in circles: of a chain, some name always arrives. Those are followed until
    every pointer leads into its circle. least is the smallest name on the way.
    """
    ways = stored(pointers.select("name", "next", "hops", F.least("name", "next").alias("least")), "ways")
    ends = pointers.where("next = name").select("next")
    waiting, steps = None, 1
    while True:
        open_ways = ways.join(ends, "next", "left_anti")
        left = open_ways.count()
        if left == 0 or (left == waiting and steps > left):
            return ways.join(open_ways, "name", "left_anti"), open_ways
        waiting = left
        onward = ways.select(F.col("name").alias("next"), F.col("next").alias("to"), F.col("hops").alias("more"), F.col("least").alias("low"))
        ways = stored(
            ways.join(onward, "next").select("name", F.col("to").alias("next"), (F.col("hops") + F.col("more")).alias("hops"), F.least("least", "low").alias("least")),
            "ways",
        )
        steps *= 2


def mapping_closure(mapping: DataFrame) -> DataFrame:
    """Follow mapping chains to their end; a cycle gives final null.

    hops counts the replacements, on a cycle those before a value would repeat. A
    self-map is not a cycle: it simply stops.
    """
    steps = mapping.select("name", F.col("mapped_name").alias("next"), F.when(F.col("mapped_name") == F.col("name"), 0).otherwise(1).alias("hops"))
    values = steps.select(F.col("next").alias("name")).distinct().join(steps, "name", "left_anti")
    pointers = stored(steps.union(values.select("name", F.col("name").alias("next"), F.lit(0).alias("hops"))), "pointers")
    arrived, lost = _follow(pointers)
    closed = arrived.select("name", F.col("next").alias("final"), "hops", F.lit(False).alias("cyclic"))
    if not lost.isEmpty():
        # After so many steps, every pointer leads to a name on a circle, and each of those is pointed to.
        circles = lost.select(F.col("next").alias("name")).distinct().join(lost, "name").select("name", "least")
        circles = stored(circles.join(circles.groupBy("least").agg(F.count(F.lit(1)).alias("length")), "least").select("name", "length"), "circles")
        ways_in = pointers.join(lost, "name", "left_semi").join(circles, "name", "left").select(
            "name", F.when(F.col("length").isNull(), F.col("next")).otherwise(F.col("name")).alias("next"), F.when(F.col("length").isNull(), 1).otherwise(0).alias("hops")
        )
        entered, _ = _follow(ways_in)
        around = entered.join(circles.withColumnRenamed("name", "next"), "next")
        closed = closed.union(around.select("name", F.lit(None).cast("string"), F.col("hops") + F.col("length") - 1, F.lit(True)))
    return closed.join(mapping, "name", "left_semi").select("name", "final", F.col("hops").cast("int").alias("hops"), "cyclic")
