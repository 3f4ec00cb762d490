"""Money column expressions: reading currency text and formatting amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorflow.functions.text import strip
from donorflow.settings import AMOUNT_PATTERN

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def parse_amount(raw: Column) -> Column:
    """Currency text to decimal(18,2); null when it is not a number.

    Every '$' and ',' is removed, the ends are stripped, and what is left must
    be a plain decimal number (sign, digits, one point, exponent). The cast
    rounds half-up to cents and gives null when the value overflows. Most
    texts have nothing to strip, which takes longer than all the rest.
    """
    bare = F.translate(raw, "$,", "")
    stripped = strip(bare)
    return F.when(bare.rlike(AMOUNT_PATTERN), bare.try_cast(AMOUNT_TYPE)).when(
        stripped.rlike(AMOUNT_PATTERN), stripped.try_cast(AMOUNT_TYPE)
    )


def format_money(amount: Column) -> Column:
    """'$1,234.50' style text; negatives as '$-5.00'; null stays null."""
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        amount.isNotNull(),
        F.concat(F.lit("$"), sign, F.format_number(F.abs(amount), 2)),
    )


def exact_sum(amount: Column) -> Column:
    """Sum of non-null amounts as decimal(28,2); 0.00 when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE)
