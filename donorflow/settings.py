"""Rules of the donor migration that a user may want to change.

Everything the cleaning steps treat as a business rule lives in one frozen
dataclass, so a job is configured in one place and the operators stay pure
functions of their input DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

# Whole-value texts that the CRM export uses for "no value". They are the
# missing-value markers of the common CSV tool chain, matched case-sensitively.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Lower-cased company values that say "no company" rather than naming one.
NON_COMPANY_WORDS = ("n/a", "none", "used to work here")

# Entry-date layouts, tried in this order; the first that reads the whole
# value wins. Each is (layout name, full-match pattern, Spark datetime pattern).
ENTRY_DATE_LAYOUTS = (
    (
        "Mmm d, yyyy",
        r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}\z",
        "MMM d, yyyy",
    ),
    ("M/d/yyyy H:mm", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z", "M/d/yyyy H:mm"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
)

# Gift dates are read in one strict layout only.
GIFT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# An amount, once '$' and ',' are removed and the ends are stripped: optional
# sign, digits with at most one decimal point, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# ASCII address grammar: dot-separated local runs, '@', two or more labels of
# 1-63 letters, digits or hyphens that neither start nor end with a hyphen,
# the last label ending with a letter.
EMAIL_PATTERN = (
    r"^[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+)*"
    r"@([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+"
    r"([A-Za-z0-9]([A-Za-z0-9-]{0,61})?)?[A-Za-z]\z"
)
EMAIL_MAX_LENGTH = 254

# The one status that counts as money received.
PAID_STATUS = "Paid"
# The one status of a gift that was given back.
REFUNDED_STATUS = "Refunded"

FATAL_RULES = ("header_mismatch", "amount_malformed")


@dataclass(frozen=True)
class Rules:
    """Business rules of one migration run."""

    missing_value_tokens: tuple[str, ...] = MISSING_VALUE_TOKENS
    non_company_words: tuple[str, ...] = NON_COMPANY_WORDS
    entry_date_layouts: tuple[tuple[str, str, str], ...] = ENTRY_DATE_LAYOUTS
    paid_status: str = PAID_STATUS
    refunded_status: str = REFUNDED_STATUS
    email_pattern: str = EMAIL_PATTERN
    fatal_rules: tuple[str, ...] = FATAL_RULES
    # A table with at most this many rows is summed in one task.
    max_broadcast_rows: int = 100_000

    def severity(self, rule: str) -> str:
        """Whether a finding of the rule stops the migration."""
        return "fatal" if rule in self.fatal_rules else "warning"


DEFAULT_RULES = Rules()
