"""Email address column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorflow.settings import EMAIL_MAX_LENGTH, EMAIL_PATTERN


def is_well_formed(email: Column, pattern: str = EMAIL_PATTERN) -> Column:
    """True only for a non-null address of at most 254 characters that fits the grammar."""
    return F.coalesce(
        (F.length(email) <= EMAIL_MAX_LENGTH) & email.rlike(pattern), F.lit(False)
    )


def mail_domain(email: Column) -> Column:
    """Lower-cased text after the last '@' (the whole value when there is none)."""
    return F.lower(F.substring_index(email, "@", -1))
