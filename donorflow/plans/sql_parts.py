"""Building blocks for the DuckDB statements that restate the queries in SQL.

Each query module keeps, beside a query, a constant NAME_SQL: a DuckDB
statement over the donor tables (registered as views under their own names)
that returns the same columns as the Spark query. The tests run both and
compare them. The SQL follows the written definitions
directly (row_number windows, literal pair enumeration for the second
address, unnest and join for the tag mapping) rather than the aggregation
shortcuts the Spark operators use, so the two do not share a method.
"""

from __future__ import annotations

from donorflow.functions.text import WHITE_SPACE
from donorflow.settings import (
    AMOUNT_PATTERN,
    EMAIL_PATTERN,
    ENTRY_DATE_LAYOUTS,
    GIFT_DATE_PATTERN,
    MISSING_VALUE_TOKENS,
    NON_COMPANY_WORDS,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)
_TOKENS = ", ".join(_q(t) for t in MISSING_VALUE_TOKENS)
_STRFTIME = {"Mmm d, yyyy": "%b %d, %Y", "M/d/yyyy H:mm": "%m/%d/%Y %H:%M", "M/d/yyyy": "%m/%d/%Y", "yyyy-MM-dd": "%Y-%m-%d"}


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _amount(x: str) -> str:
    s = _strip(f"replace(replace({x}, '$', ''), ',', '')")
    r = f"round(try_cast({s} AS DECIMAL(38,10)), 2)"
    return f"CASE WHEN regexp_full_match({s}, {_q(AMOUNT_PATTERN)}) AND abs({r}) < 1e16 THEN {r}::DECIMAL(18,2) END"


def _gift_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_q(GIFT_DATE_PATTERN)}) THEN try_strptime({x}, '%Y-%m-%d')::DATE END"


def entry_timestamp(x: str) -> str:
    arms = " ".join(
        f"WHEN regexp_full_match({x}, {_q(p)}) THEN try_strptime({x}, {_q(_STRFTIME[name])})"
        for name, p, _ in ENTRY_DATE_LAYOUTS
    )
    return f"CASE {arms} END"


def entry_layout(x: str) -> str:
    arms = " ".join(
        f"WHEN regexp_full_match({x}, {_q(p)}) AND try_strptime({x}, {_q(_STRFTIME[name])}) IS NOT NULL THEN {_q(name)}"
        for name, p, _ in ENTRY_DATE_LAYOUTS
    )
    return f"CASE WHEN {x} IS NULL THEN 'null' {arms} ELSE 'unparseable' END"


def well_formed_sql(x: str) -> str:
    return f"coalesce(length({x}) <= 254 AND regexp_full_match({x}, {_q(EMAIL_PATTERN)}), false)"


def mail_domain_sql(x: str) -> str:
    return f"lower(string_split({x}, '@')[-1])"


def _money(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE '$' || CASE WHEN {x} < 0 THEN '-' ELSE '' END"
        f" || format('{{:,}}', floor(abs({x}))::HUGEINT) || '.'"
        f" || lpad(((abs({x}) * 100)::HUGEINT % 100)::VARCHAR, 2, '0') END"
    )


CONSTITUENT_TEXT_COLUMNS = ("first_name", "last_name", "date_entered", "primary_email", "company", "salutation", "job_title", "tags", "marital_status")
_D_COLS = ("amount_raw", "donation_date", "payment_method", "campaign", "status")

BASE = f"""
c AS (SELECT row_seq, patron_id, {", ".join(_nt(x) for x in CONSTITUENT_TEXT_COLUMNS)} FROM constituents),
e AS (SELECT row_seq, patron_id, {_nt("email")} FROM emails),
d0 AS (SELECT row_seq, patron_id, {", ".join(_nt(x) for x in _D_COLS)}, received_at FROM donations),
d AS (SELECT row_seq, patron_id, amount_raw, {_amount("amount_raw")} AS amount, donation_date,
             {_gift_date("donation_date")} AS gift_date, payment_method, campaign, status, received_at FROM d0),
v AS (SELECT lower(domain) AS domain, coalesce(bool_and(deliverable), true) AS deliverable
      FROM domain_status WHERE domain IS NOT NULL GROUP BY 1),
ef AS (SELECT e.row_seq, e.patron_id, e.email, {mail_domain_sql("e.email")} AS domain, {well_formed_sql("e.email")} AS well_formed,
              coalesce(v.deliverable, true) AS deliverable
       FROM e LEFT JOIN v ON {mail_domain_sql("e.email")} = v.domain),
ve AS (SELECT row_seq, patron_id, email FROM ef WHERE well_formed AND deliverable),
fv AS (SELECT patron_id, email FROM (
         SELECT patron_id, email, row_number() OVER (PARTITION BY patron_id ORDER BY row_seq) AS rn
         FROM ve WHERE patron_id IS NOT NULL) WHERE rn = 1),
pv AS (SELECT c.row_seq, c.patron_id, c.primary_email,
              {well_formed_sql("c.primary_email")} AND coalesce(v.deliverable, true) AS primary_valid
       FROM c LEFT JOIN v ON {mail_domain_sql("c.primary_email")} = v.domain),
p1 AS (SELECT pv.row_seq, pv.patron_id, CASE WHEN pv.primary_valid THEN pv.primary_email ELSE fv.email END AS email1
       FROM pv LEFT JOIN fv ON pv.patron_id = fv.patron_id),
cand AS (SELECT p1.patron_id, ve.email,
                row_number() OVER (PARTITION BY p1.patron_id ORDER BY p1.row_seq, ve.row_seq) AS rn
         FROM p1 JOIN ve ON p1.patron_id = ve.patron_id WHERE p1.email1 IS DISTINCT FROM ve.email),
p2 AS (SELECT p1.row_seq, p1.patron_id, p1.email1, s.email AS email2
       FROM p1 LEFT JOIN (SELECT patron_id, email FROM cand WHERE rn = 1) s ON p1.patron_id = s.patron_id),
paid AS (SELECT row_seq, patron_id, amount, gift_date, payment_method, campaign, received_at FROM d WHERE status = 'Paid'),
life AS (SELECT patron_id, coalesce(sum(amount), 0)::DECIMAL(28,2) AS lifetime, count(*) AS paid_lines
         FROM paid WHERE patron_id IS NOT NULL GROUP BY patron_id),
latest AS (SELECT patron_id, row_seq, gift_date, amount FROM (
             SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY gift_date DESC NULLS LAST, row_seq) AS rn
             FROM paid WHERE patron_id IS NOT NULL) WHERE rn = 1),
summary AS (SELECT l.patron_id, {_money("l.lifetime")} AS lifetime_donations,
                   strftime(t.gift_date, '%Y-%m-%d') AS most_recent_donation_date,
                   {_money("t.amount")} AS most_recent_donation_amount
            FROM life l JOIN latest t ON l.patron_id = t.patron_id),
tm AS (SELECT name, mapped_name FROM (
         SELECT {_strip("name")} AS name, {_strip("mapped_name")} AS mapped_name,
                row_number() OVER (PARTITION BY {_strip("name")} ORDER BY row_seq DESC) AS rn
         FROM tag_mapping WHERE name IS NOT NULL AND mapped_name IS NOT NULL) WHERE rn = 1),
pieces AS (SELECT row_seq, {_strip("piece")} AS piece FROM (
             SELECT row_seq, unnest(string_split(tags, ',')) AS piece FROM c WHERE tags IS NOT NULL)),
mapped AS (SELECT p.row_seq, coalesce(tm.mapped_name, p.piece) AS t FROM pieces p LEFT JOIN tm ON p.piece = tm.name),
ct AS (SELECT row_seq, array_to_string(list_sort(list_distinct(list(t))), ', ') AS tags FROM mapped GROUP BY row_seq),
canon AS (SELECT c.row_seq, c.patron_id, ct.tags FROM c LEFT JOIN ct ON c.row_seq = ct.row_seq),
tagrows AS (SELECT row_seq, patron_id, unnest(string_split(tags, ', ')) AS tag FROM canon WHERE tags IS NOT NULL)
"""

CONSTITUENT_TYPE = (
    "CASE WHEN c.first_name IS NOT NULL AND c.last_name IS NOT NULL THEN 'Person' "
    f"WHEN c.company IS NOT NULL AND lower(c.company) NOT IN ({', '.join(_q(w) for w in NON_COMPANY_WORDS)}) "
    "THEN 'Company' ELSE 'Unknown' END"
)
BACKGROUND_LINE = (
    "coalesce(trim(concat_ws('; ', CASE WHEN c.job_title IS NOT NULL THEN 'Job Title: ' || c.job_title END, "
    "CASE WHEN c.marital_status IS NOT NULL AND c.marital_status <> 'Unknown' "
    "THEN 'Marital Status: ' || c.marital_status END), '; '), '')"
)


def with_cleaned(body: str, ctes: str = "") -> str:
    """The statement body after the cleaned-table CTEs and any extra ones."""
    extra = f", {ctes}" if ctes else ""
    return f"WITH {BASE}{extra}\n{body}"
