"""Email checks and the choice of each record's two addresses.

An address is valid when it fits the ASCII grammar and its domain accepts
mail according to the domain lookup (absent domains are deliverable). The
primary address of a record is kept when valid, otherwise the patron's first
valid listed address takes its place; the second address is the first valid
listed address that differs from the repaired primary.

Nothing here pairs every record of a patron with every address: each patron
is reduced to its first two distinct valid addresses and to a few flags
about its records, all with aggregations that combine map-side, so a patron
holding a large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorflow.functions import is_well_formed, mail_domain
from donorflow.settings import DEFAULT_RULES, Rules


def domain_verdicts(domain_status: DataFrame) -> DataFrame:
    """One verdict per lower-cased domain: false if any row says false.

    Rows with a null verdict are ignored; a domain with only nulls is deliverable.
    """
    return (
        domain_status.where(F.col("domain").isNotNull())
        .groupBy(F.lower("domain").alias("domain"))
        .agg(F.coalesce(F.bool_and("deliverable"), F.lit(True)).alias("deliverable"))
    )


def _with_verdict(df: DataFrame, email_col: str, verdicts: DataFrame, rules: Rules) -> DataFrame:
    lookup = verdicts.select(F.col("domain").alias("_vdomain"), F.col("deliverable").alias("_verdict"))
    return (
        df.withColumn("_domain", mail_domain(F.col(email_col)))
        .join(lookup, F.col("_domain") == F.col("_vdomain"), "left")
        .drop("_vdomain")
    )


def flag_emails(emails: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add domain, well_formed and deliverable to each emails row."""
    return (
        _with_verdict(emails, "email", verdicts, rules)
        .withColumn("well_formed", is_well_formed(F.col("email"), rules.email_pattern))
        .withColumn("deliverable", F.coalesce(F.col("_verdict"), F.lit(True)))
        .withColumnRenamed("_domain", "domain")
        .drop("_verdict")
    )


def valid_emails(flagged: DataFrame) -> DataFrame:
    """Listed addresses that are well formed and deliverable, unchanged."""
    return flagged.where(F.col("well_formed") & F.col("deliverable")).select("row_seq", "patron_id", "email")


def first_two_addresses(valid: DataFrame) -> DataFrame:
    """Per patron, the first valid address (first) and the next different one (second).

    Each distinct address is ranked by its first row_seq. The row_number
    filter lets Spark keep at most two rows per patron in every task before
    the shuffle, so a patron with very many addresses stays cheap.
    """
    firsts = (
        valid.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id", "email")
        .agg(F.min("row_seq").alias("seq"))
    )
    ranked = firsts.withColumn(
        "rn", F.row_number().over(Window.partitionBy("patron_id").orderBy("seq"))
    ).where(F.col("rn") <= 2)
    return ranked.groupBy("patron_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("email"))).alias("first_email"),
        F.max(F.when(F.col("rn") == 2, F.col("email"))).alias("second_email"),
    )


def first_valid_email(valid: DataFrame) -> DataFrame:
    """Each patron's valid listed address with the smallest row_seq."""
    return (
        valid.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.min_by("email", "row_seq").alias("email"))
    )


def flag_primary(constituents: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add primary_valid: the primary address passes both email checks."""
    return (
        _with_verdict(constituents, "primary_email", verdicts, rules)
        .withColumn(
            "primary_valid",
            is_well_formed(F.col("primary_email"), rules.email_pattern) & F.coalesce(F.col("_verdict"), F.lit(True)),
        )
        .drop("_domain", "_verdict")
    )


def keep_own_address(constituents: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add email1 and email2 to records without a patron id: only a valid primary address remains."""
    flagged = flag_primary(constituents, verdicts, rules)
    own = F.when(F.col("primary_valid"), F.col("primary_email"))
    return flagged.withColumn("email1", own).withColumn("email2", F.lit(None).cast("string")).drop("primary_valid")


def resolve_emails(
    constituents: DataFrame, valid: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add email1 (repaired primary) and email2 to every constituents row.

    For a patron, the candidates for email2 are pairs of one of its records r
    and one of its valid addresses e with e != r.email1, taken in the order
    (r.row_seq, e.row_seq). With first and second the patron's first two
    distinct valid addresses, the winning pair is found without listing pairs:
    if the earliest record's email1 differs from first, the answer is first;
    otherwise it is second when there is one; otherwise first again when any
    record's email1 differs from it; otherwise there is no candidate.
    """
    top2 = first_two_addresses(valid)
    with_first = (
        flag_primary(constituents, verdicts, rules)
        .join(top2, "patron_id", "left")
        .withColumn(
            "email1",
            F.when(F.col("primary_valid"), F.col("primary_email")).otherwise(F.col("first_email")),
        )
    )
    differs = ~F.col("email1").eqNullSafe(F.col("first_email"))
    per_patron = (
        with_first.where(F.col("patron_id").isNotNull() & F.col("first_email").isNotNull())
        .groupBy("patron_id")
        .agg(
            F.min_by(differs, "row_seq").alias("earliest_differs"),
            F.bool_or(differs).alias("any_differs"),
            F.max("first_email").alias("first_email"),
            F.max("second_email").alias("second_email"),
        )
        .select(
            "patron_id",
            F.when(F.col("earliest_differs"), F.col("first_email"))
            .when(F.col("second_email").isNotNull(), F.col("second_email"))
            .when(F.col("any_differs"), F.col("first_email"))
            .alias("email2"),
        )
    )
    return with_first.drop("first_email", "second_email", "primary_valid").join(per_patron, "patron_id", "left")


def deletion_variants(text: Column) -> Column:
    """The text, and every text that is left of it without one or two of its characters."""

    def one_less(value: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(value)),
            lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.length(value))),
        )

    shorter = F.array_distinct(one_less(text))
    return F.array_distinct(F.concat(F.array(text), shorter, F.flatten(F.transform(shorter, one_less))))


def domain_repairs(used: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(domain, repaired): for each used dead domain, the working one that was probably meant.

    used: (domain, addresses), one row per domain. Working domains at most two
    character edits away are candidates; the fewest edits win, then the most addresses,
    then the first by code point. Texts within two edits of each other
    share a text with at most two characters deleted, so candidates meet in
    an equi-join on those.
    """
    listed = verdicts.join(used, "domain", "left").withColumn("variant", F.explode(deletion_variants(F.col("domain"))))
    dead = listed.where(~F.col("deliverable") & F.col("addresses").isNotNull()).select("domain", "variant")
    working = listed.where("deliverable").select(
        F.col("domain").alias("repaired"), F.coalesce("addresses", F.lit(0)).alias("addresses"), "variant"
    )
    edits = F.levenshtein("domain", "repaired")
    return (
        dead.join(working, "variant")
        .withColumn("edits", edits)
        .where("edits <= 2")
        .groupBy("domain")
        .agg(F.min_by("repaired", F.struct("edits", -F.col("addresses"), "repaired")).alias("repaired"))
    )


def repair_domains(constituents: DataFrame, emails: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(source, row_seq, patron_id, address, suggestion) for well-formed addresses on a mistyped, dead domain."""
    rows = [
        table.select(F.lit(source).alias("source"), "row_seq", "patron_id", F.col(column).alias("address"))
        for source, table, column in (("emails", emails, "email"), ("constituents", constituents, "primary_email"))
    ]
    addresses = (
        rows[0].unionByName(rows[1])
        .where(is_well_formed(F.col("address"), rules.email_pattern))
        .withColumn("domain", mail_domain(F.col("address")))
    )
    used = addresses.groupBy("domain").agg(F.count(F.lit(1)).alias("addresses"))
    suggestion = F.concat(F.substring_index("address", "@", 1), F.lit("@"), F.col("repaired"))
    return addresses.join(domain_repairs(used, verdicts), "domain").select(
        "source", "row_seq", "patron_id", "address", suggestion.alias("suggestion")
    )
