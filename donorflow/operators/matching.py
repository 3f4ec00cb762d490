"""Probable duplicate constituents across different patron ids.

A name alone proves little, so records must share a second trait:

- address: any well-formed address of the patron, primary or listed, with last
  names that sound alike and the same first initial ("Jon Smith", "John Smyth");
- entry_day: the day the record was entered, with first and last names that sound alike.

The sound of a name (Soundex) is part of the key, which also divides the records of a
widely shared address. Groups come from one aggregation and a join back; records are never
paired with one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorflow.functions import is_well_formed, parse_entry_date


def _plain(name: str) -> Column:
    """The name in lower case, only letters and digits; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(F.col(name), r"[^\p{L}\p{N}]", "")), F.lit(""))


def match_keys(constituents: DataFrame, emails: DataFrame) -> DataFrame:
    """(row_seq, patron_id, key_kind, match_key) for every usable key of every record."""
    first, last = _plain("first_name"), _plain("last_name")
    named = constituents.where(F.col("patron_id").isNotNull() & first.isNotNull() & last.isNotNull()).select(
        "row_seq", "patron_id", "primary_email", F.substring(first, 1, 1).alias("initial"),
        F.soundex(first).alias("first_sound"), F.soundex(last).alias("last_sound"),
        F.date_format(parse_entry_date(F.col("date_entered")), "yyyy-MM-dd").alias("day"),
    )
    listed = named.drop("primary_email").join(emails.select("patron_id", F.col("email").alias("primary_email")), "patron_id")
    by_address = named.unionByName(listed).where(is_well_formed(F.col("primary_email"))).select(
        "row_seq", "patron_id", F.lit("address").alias("key_kind"),
        F.concat_ws("|", F.lower("primary_email"), "last_sound", "initial").alias("match_key"),
    )
    by_day = named.where(F.col("day").isNotNull()).select(
        "row_seq", "patron_id", F.lit("entry_day").alias("key_kind"),
        F.concat_ws("|", "day", "last_sound", "first_sound").alias("match_key"),
    )
    return by_address.distinct().unionByName(by_day)


def fuzzy_duplicates(constituents: DataFrame, emails: DataFrame) -> DataFrame:
    """Records whose match key is shared with another patron id, with the smallest such id as survivor."""
    keyed = match_keys(constituents, emails)
    groups = (
        keyed.groupBy("key_kind", "match_key")
        .agg(F.count_distinct("patron_id").alias("ids_sharing"), F.min("patron_id").alias("survivor_id"))
        .where(F.col("ids_sharing") >= 2)
    )
    return keyed.join(groups, ["key_kind", "match_key"]).select(
        "row_seq", "patron_id", "key_kind", "match_key", "ids_sharing", "survivor_id"
    )
