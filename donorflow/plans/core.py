"""Entry points of the cleaning steps, each reading a donor export folder.

Every function takes (spark, data_dir), scans the Parquet tables of that
folder and returns the lazy result; nothing runs until the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorflow.functions import is_well_formed
from donorflow.operators import cleaning, contacts, giving, quality, tags
from donorflow.plans.profiles import build_merged_profiles, build_profiles
from donorflow.sources import tables as src
from donorflow.settings import DEFAULT_RULES
from donorflow.plans.sql_parts import BACKGROUND_LINE, CONSTITUENT_TYPE, entry_layout, entry_timestamp, mail_domain_sql, well_formed_sql, with_cleaned


def _tables(spark: SparkSession, data_dir: str) -> src.DonorTables:
    return src.read_donor_tables(spark, data_dir, DEFAULT_RULES)


def _columns(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    return {name: src.read_raw(spark, data_dir, name).columns for name in src.DONOR_EXPORTS}


# Scans and lookups


def scan_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents bound by column name, tokens nulled, file order in row_seq."""
    return _tables(spark, data_dir).constituents


SCAN_CONSTITUENTS_SQL = with_cleaned("SELECT * FROM c")


def scan_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed addresses bound by name; row_seq is the priority order."""
    return _tables(spark, data_dir).emails


SCAN_EMAILS_SQL = with_cleaned("SELECT * FROM e")


def scan_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift lines with typed amount and gift date next to the raw text."""
    return _tables(spark, data_dir).donations


SCAN_DONATIONS_SQL = with_cleaned("SELECT * FROM d")


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents with every missing-value token turned into null."""
    return _tables(spark, data_dir).constituents


NULL_TOKENS_SQL = with_cleaned("SELECT * FROM c")


def load_tag_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stripped target per stripped tag name."""
    return tags.load_tag_mapping(_tables(spark, data_dir).tag_mapping)


LOAD_TAG_MAPPING_SQL = with_cleaned("SELECT name, mapped_name FROM tm")


def domain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deliverability verdict per lower-cased domain."""
    return contacts.domain_verdicts(_tables(spark, data_dir).domain_status)


DOMAIN_VERDICTS_SQL = with_cleaned("SELECT domain, deliverable FROM v")


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unexpected columns of the three donor exports."""
    return quality.check_headers(spark, _columns(spark, data_dir))


# Record cleaning


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gift line's currency text as an exact two-decimal amount."""
    return _tables(spark, data_dir).donations.select("row_seq", "amount_raw", "amount")


CLEAN_AMOUNTS_SQL = with_cleaned("SELECT row_seq, amount_raw, amount FROM d")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry dates parsed from their mixed layouts and rendered to the second."""
    return cleaning.normalize_dates(_tables(spark, data_dir).constituents, DEFAULT_RULES)


NORMALIZE_DATES_SQL = with_cleaned(
    f"SELECT row_seq, date_entered, {entry_timestamp('date_entered')} AS created_at, "
    f"strftime({entry_timestamp('date_entered')}, '%Y-%m-%d %H:%M:%S') AS created_text FROM c"
)


def constituent_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person, Company or Unknown for each record."""
    return _tables(spark, data_dir).constituents.select(
        "row_seq", "patron_id", cleaning.constituent_type(DEFAULT_RULES).alias("type")
    )


CONSTITUENT_TYPE_SQL = with_cleaned(f"SELECT c.row_seq, c.patron_id, {CONSTITUENT_TYPE} AS type FROM c")


def background_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The background line composed from job title and marital status."""
    return _tables(spark, data_dir).constituents.select("row_seq", cleaning.background_info().alias("background_info"))


BACKGROUND_INFO_SQL = with_cleaned(f"SELECT c.row_seq, {BACKGROUND_LINE} AS background_info FROM c")


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per entry-date layout, with unparseable and null ones."""
    return cleaning.date_layouts(_tables(spark, data_dir).constituents, DEFAULT_RULES)


DATE_FORMAT_MIX_SQL = with_cleaned(f"SELECT {entry_layout('date_entered')} AS layout, count(*) AS records FROM c GROUP BY 1")


# Tags


def canonical_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's tag list rewritten through the mapping."""
    t = _tables(spark, data_dir)
    records = t.constituents.select("row_seq", "patron_id", "tags")
    return tags.canonical_tags(records, tags.load_tag_mapping(t.tag_mapping), DEFAULT_RULES)


CANONICAL_TAGS_SQL = with_cleaned("SELECT row_seq, patron_id, tags FROM canon")


def constituent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and canonical tag piece."""
    return tags.explode_tags(canonical_tags(spark, data_dir))


CONSTITUENT_TAGS_SQL = with_cleaned(
    "SELECT row_seq, generate_subscripts(string_split(tags, ', '), 1)::INT AS pos, patron_id, "
    "unnest(string_split(tags, ', ')) AS tag FROM canon WHERE tags IS NOT NULL"
)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per mapped tag, most frequent first."""
    return tags.count_tags(canonical_tags(spark, data_dir))


TAG_COUNTS_SQL = with_cleaned("SELECT tag AS tag_name, count(*) AS tag_count FROM tagrows GROUP BY tag ORDER BY tag_count DESC, tag_name")


def unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags in use that the mapping does not cover."""
    t = _tables(spark, data_dir)
    return tags.unmapped_tags(t.constituents, tags.load_tag_mapping(t.tag_mapping), DEFAULT_RULES)


UNMAPPED_TAGS_SQL = with_cleaned(
    "SELECT piece AS tag, count(*) AS uses, count(DISTINCT row_seq) AS records FROM up GROUP BY piece",
    "up AS (SELECT * FROM pieces WHERE piece NOT IN (SELECT name FROM tm))",
)


def tag_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping entries that are overridden, chained, empty or padded."""
    return tags.mapping_conflicts(_tables(spark, data_dir).tag_mapping)


def tag_mapping_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each mapped tag ends when chains are followed."""
    return tags.mapping_closure(tags.load_tag_mapping(_tables(spark, data_dir).tag_mapping))


# Addresses


def _flagged(t: src.DonorTables) -> DataFrame:
    return contacts.flag_emails(t.emails, contacts.domain_verdicts(t.domain_status), DEFAULT_RULES)


def email_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listed address fits the ASCII address grammar."""
    return _tables(spark, data_dir).emails.select(
        "row_seq", "email", is_well_formed(F.col("email"), DEFAULT_RULES.email_pattern).alias("well_formed")
    )


EMAIL_SYNTAX_SQL = with_cleaned("SELECT row_seq, email, well_formed FROM ef")


def email_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listed address's domain accepts mail."""
    return _flagged(_tables(spark, data_dir)).select("row_seq", "domain", "deliverable")


EMAIL_DELIVERABILITY_SQL = with_cleaned("SELECT row_seq, domain, deliverable FROM ef")


def valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed addresses that are well formed and deliverable."""
    return contacts.valid_emails(_flagged(_tables(spark, data_dir)))


VALID_EMAILS_SQL = with_cleaned("SELECT row_seq, patron_id, email FROM ve")


def first_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patron's first valid listed address in file order."""
    return contacts.first_valid_email(valid_emails(spark, data_dir))


FIRST_VALID_EMAIL_SQL = with_cleaned("SELECT patron_id, email FROM fv")


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    verdicts = contacts.domain_verdicts(t.domain_status)
    valid = contacts.valid_emails(contacts.flag_emails(t.emails, verdicts, DEFAULT_RULES))
    records = t.constituents.select("row_seq", "patron_id", "primary_email")
    known, unknown = records.where(F.col("patron_id").isNotNull()), records.where(F.col("patron_id").isNull())
    resolved = contacts.resolve_emails(known, valid, verdicts, DEFAULT_RULES)
    return resolved.unionByName(contacts.keep_own_address(unknown, verdicts, DEFAULT_RULES))


def primary_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's repaired primary address."""
    return _resolved(spark, data_dir).select("row_seq", "patron_id", "email1")


PRIMARY_EMAIL_SQL = with_cleaned("SELECT row_seq, patron_id, email1 FROM p1")


def secondary_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's repaired primary and its patron's second address."""
    return _resolved(spark, data_dir).select("row_seq", "patron_id", "email1", "email2")


SECONDARY_EMAIL_SQL = with_cleaned("SELECT row_seq, patron_id, email1, email2 FROM p2")


def email_domain_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested addresses for those on a dead domain that looks like a mistyped working one."""
    t = _tables(spark, data_dir)
    return contacts.repair_domains(t.constituents, t.emails, contacts.domain_verdicts(t.domain_status), DEFAULT_RULES)


EMAIL_DOMAIN_REPAIRS_SQL = with_cleaned(
    """SELECT w.source, w.row_seq, w.patron_id, w.address, string_split(w.address, '@')[1] || '@' || r.repaired AS suggestion
FROM written w JOIN ranked r ON w.domain = r.domain WHERE r.place = 1""",
    f"""written AS (SELECT *, {mail_domain_sql("address")} AS domain FROM (
    SELECT 'emails' AS source, row_seq, patron_id, email AS address FROM e
    UNION ALL SELECT 'constituents', row_seq, patron_id, primary_email FROM c) WHERE {well_formed_sql("address")}),
used AS (SELECT domain, count(*) AS addresses FROM written GROUP BY domain),
ranked AS (SELECT dead.domain, alive.domain AS repaired, row_number() OVER (PARTITION BY dead.domain
    ORDER BY levenshtein(dead.domain, alive.domain), coalesce(used.addresses, 0) DESC, alive.domain) AS place
  FROM v dead JOIN v alive ON NOT dead.deliverable AND alive.deliverable AND levenshtein(dead.domain, alive.domain) <= 2
  LEFT JOIN used ON alive.domain = used.domain)""",
)


# Giving


def paid_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift lines whose status is exactly Paid."""
    return giving.paid(_tables(spark, data_dir).donations, DEFAULT_RULES)


PAID_DONATIONS_SQL = with_cleaned("SELECT * FROM paid")


def lifetime_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's exact sum of paid gifts."""
    return giving.lifetime_donations(paid_donations(spark, data_dir))


LIFETIME_DONATIONS_SQL = with_cleaned("SELECT * FROM life")


def latest_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's most recent paid gift."""
    return giving.latest_donation(paid_donations(spark, data_dir))


LATEST_DONATION_SQL = with_cleaned("SELECT * FROM latest")


def donation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted lifetime total and latest gift per donor."""
    return giving.donation_summary(paid_donations(spark, data_dir))


DONATION_SUMMARY_SQL = with_cleaned("SELECT * FROM summary")


def constituent_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its patron's giving summary."""
    t = _tables(spark, data_dir)
    summary = giving.donation_summary(giving.paid(t.donations, DEFAULT_RULES))
    return giving.attach_giving(t.constituents.select("row_seq", "patron_id"), summary).select(
        "row_seq", "patron_id", "lifetime_donations", "most_recent_donation_date", "most_recent_donation_amount"
    )


CONSTITUENT_GIVING_SQL = with_cleaned(
    "SELECT c.row_seq, c.patron_id, s.lifetime_donations, s.most_recent_donation_date, "
    "s.most_recent_donation_amount FROM c LEFT JOIN summary s ON c.patron_id = s.patron_id"
)


# The profile table and the quality gate


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned profile per constituent record."""
    return build_profiles(_tables(spark, data_dir), DEFAULT_RULES)


PROFILES_SQL = with_cleaned(
    f"""SELECT c.row_seq, c.patron_id, {CONSTITUENT_TYPE} AS type, c.first_name, c.last_name, c.company,
       strftime({entry_timestamp("c.date_entered")}, '%Y-%m-%d %H:%M:%S') AS created_at,
       p2.email1, p2.email2, c.salutation AS title, canon.tags, {BACKGROUND_LINE} AS background_info,
       s.lifetime_donations, s.most_recent_donation_date, s.most_recent_donation_amount
FROM c JOIN p2 ON c.row_seq = p2.row_seq JOIN canon ON c.row_seq = canon.row_seq
LEFT JOIN summary s ON c.patron_id = s.patron_id"""
)


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per patron id, for a system that wants ids to be unique."""
    return build_merged_profiles(_tables(spark, data_dir), DEFAULT_RULES)


def _first_value(column: str) -> str:
    return f"(list({column} ORDER BY row_seq) FILTER ({column} IS NOT NULL))[1] AS {column}"


MERGED_PROFILES_SQL = with_cleaned(
    f"""SELECT c.patron_id, {CONSTITUENT_TYPE} AS type, c.first_name, c.last_name, c.company,
       strftime(c.created, '%Y-%m-%d %H:%M:%S') AS created_at, a.email1,
       (SELECT (list(ve.email ORDER BY ve.row_seq))[1] FROM ve WHERE ve.patron_id = a.patron_id AND ve.email <> a.email1) AS email2,
       c.salutation AS title, mt.tags, {BACKGROUND_LINE} AS background_info,
       s.lifetime_donations, s.most_recent_donation_date, s.most_recent_donation_amount, c.records
FROM merged c JOIN addressed a ON c.patron_id = a.patron_id LEFT JOIN merged_tags mt ON c.patron_id = mt.patron_id
LEFT JOIN summary s ON c.patron_id = s.patron_id""",
    f"""merged AS (SELECT patron_id, count(*) AS records, min({entry_timestamp("date_entered")}) AS created,
    {", ".join(_first_value(x) for x in ("first_name", "last_name", "company", "salutation", "job_title"))},
    (list(marital_status ORDER BY row_seq) FILTER (marital_status <> 'Unknown'))[1] AS marital_status
  FROM c WHERE patron_id IS NOT NULL GROUP BY patron_id),
merged_tags AS (SELECT c.patron_id, array_to_string(list_sort(list_distinct(list(m.t))), ', ') AS tags
  FROM c JOIN mapped m ON c.row_seq = m.row_seq GROUP BY c.patron_id),
addressed AS (SELECT g.patron_id, coalesce(g.own, fv.email) AS email1 FROM (
    SELECT patron_id, (list(primary_email ORDER BY row_seq) FILTER (primary_valid))[1] AS own
    FROM pv WHERE patron_id IS NOT NULL GROUP BY patron_id) g LEFT JOIN fv ON g.patron_id = fv.patron_id)""",
)


def issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data-quality finding of the migration."""
    columns = _columns(spark, data_dir)
    if src.has_missing_columns(columns):
        return quality.header_issues(spark, columns)
    t = _tables(spark, data_dir)
    return quality.issues(
        spark,
        columns,
        t.constituents,
        t.emails,
        t.donations,
        t.tag_mapping,
        contacts.domain_verdicts(t.domain_status),
        DEFAULT_RULES,
    )


ISSUES_SQL = with_cleaned(
    f"""SELECT 'donations' AS source, 'amount_malformed' AS rule, 'fatal' AS severity, patron_id, amount_raw AS value
FROM d WHERE amount_raw IS NOT NULL AND amount IS NULL
UNION ALL SELECT 'donations', 'amount_non_positive', 'warning', patron_id, amount_raw FROM d WHERE amount_raw IS NULL OR amount <= 0
UNION ALL SELECT 'constituents', 'duplicate_patron_id', 'warning', patron_id, count(*)::VARCHAR
  FROM c WHERE patron_id IS NOT NULL GROUP BY patron_id HAVING count(*) > 1
UNION ALL SELECT 'tag_mapping', 'tag_mapping_unavailable', 'warning', NULL, NULL WHERE (SELECT count(*) FROM tag_mapping) = 0
UNION ALL SELECT 'emails', 'email_invalid', 'warning', patron_id, email FROM ef WHERE NOT (well_formed AND deliverable)
UNION ALL SELECT 'constituents', 'primary_email_missing', 'warning', patron_id, NULL FROM c WHERE primary_email IS NULL
UNION ALL SELECT 'constituents', 'primary_email_invalid', 'warning', patron_id, primary_email
  FROM pv WHERE primary_email IS NOT NULL AND NOT primary_valid
UNION ALL SELECT 'constituents', 'date_unparseable', 'warning', patron_id, date_entered
  FROM c WHERE date_entered IS NOT NULL AND {entry_timestamp("date_entered")} IS NULL
UNION ALL SELECT 'donations', 'date_unparseable', 'warning', patron_id, donation_date
  FROM d WHERE donation_date IS NOT NULL AND gift_date IS NULL"""
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four gate checks and whether each passed."""
    columns = _columns(spark, data_dir)
    if src.has_missing_columns(columns):  # nothing else can be read, so nothing else is found
        constituents = spark.createDataFrame([], "patron_id bigint")
        return quality.validation_report(spark, columns, constituents, spark.createDataFrame([], "amount_raw string, amount double"))
    t = _tables(spark, data_dir)
    return quality.validation_report(spark, columns, t.constituents, t.donations)


VALIDATION_REPORT_SQL = with_cleaned(
    """SELECT rule, severity, findings, findings = 0 OR severity = 'warning' AS passed FROM (
  SELECT 'header_mismatch' AS rule, 'fatal' AS severity, 0::BIGINT AS findings
  UNION ALL SELECT 'amount_malformed', 'fatal', count(*) FROM d WHERE amount_raw IS NOT NULL AND amount IS NULL
  UNION ALL SELECT 'duplicate_patron_id', 'warning', count(*) FROM (
      SELECT patron_id FROM c WHERE patron_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'amount_non_positive', 'warning', count(*) FROM d WHERE amount_raw IS NULL OR amount <= 0)"""
)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patron ids found on more than one record."""
    return quality.duplicate_ids(_tables(spark, data_dir).constituents)


DUPLICATE_IDS_SQL = with_cleaned(
    "SELECT patron_id, count(*) AS rows FROM c WHERE patron_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)


def malformed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift lines whose amount text is not money."""
    return quality.malformed_amounts(_tables(spark, data_dir).donations)


MALFORMED_AMOUNTS_SQL = with_cleaned("SELECT row_seq, patron_id, amount_raw FROM d WHERE amount_raw IS NOT NULL AND amount IS NULL")


def non_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift lines with a missing, zero or negative amount."""
    return quality.non_positive_amounts(_tables(spark, data_dir).donations)


NON_POSITIVE_AMOUNTS_SQL = with_cleaned(
    "SELECT row_seq, patron_id, amount_raw, amount FROM d WHERE amount_raw IS NULL OR amount <= 0"
)
