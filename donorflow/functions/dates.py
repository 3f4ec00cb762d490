"""Date column expressions for the export's mixed text layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorflow.settings import ENTRY_DATE_LAYOUTS, GIFT_DATE_PATTERN


def parse_entry_date(raw: Column, layouts=ENTRY_DATE_LAYOUTS) -> Column:
    """Timestamp of the first layout that reads the whole value, else null.

    A layout only applies when its full-match pattern fits, so a value is never
    half-read, and impossible calendar dates give null. The listed patterns are
    disjoint, so trying them in order is the same as taking the first fit.
    """
    expr = None
    for _, pattern, fmt in layouts:
        value = F.try_to_timestamp(raw, F.lit(fmt))
        expr = F.when(raw.rlike(pattern), value) if expr is None else expr.when(raw.rlike(pattern), value)
    return expr


def entry_date_layout(raw: Column, layouts=ENTRY_DATE_LAYOUTS) -> Column:
    """Name of the layout a value is read in, 'unparseable' or 'null'."""
    expr = F.when(raw.isNull(), F.lit("null"))
    for name, pattern, fmt in layouts:
        expr = expr.when(
            raw.rlike(pattern) & F.try_to_timestamp(raw, F.lit(fmt)).isNotNull(), F.lit(name)
        )
    return expr.otherwise(F.lit("unparseable"))


def render_timestamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def parse_gift_date(raw: Column) -> Column:
    """Strict yyyy-MM-dd with a valid calendar date, else null."""
    return F.when(raw.rlike(GIFT_DATE_PATTERN), raw.try_cast("date"))
