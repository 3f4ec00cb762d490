"""Column expressions built from Spark's own functions; no Python UDFs."""

from donorflow.functions.dates import entry_date_layout, parse_entry_date, parse_gift_date, render_timestamp
from donorflow.functions.email import is_well_formed, mail_domain
from donorflow.functions.money import exact_sum, format_money, parse_amount
from donorflow.functions.text import WHITE_SPACE, null_if_token, strip

__all__ = [
    "WHITE_SPACE",
    "entry_date_layout",
    "exact_sum",
    "format_money",
    "is_well_formed",
    "mail_domain",
    "null_if_token",
    "parse_amount",
    "parse_entry_date",
    "parse_gift_date",
    "render_timestamp",
    "strip",
]
