"""Who will give again: a logistic regression on each donor's giving history.

The model learns from the year before the last: what was known before that
year, and who gave in it. It is then applied to what was known before the last year.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNS = ("lines", "recent_lines", "years_with_gifts", "days_since", "days_known")


def history_before(year: int) -> list[Column]:
    """Aggregates over a donor's dated lines: the signs known before `year`, and whether the donor gave in it."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    before = F.col("gift_date") < start
    recent = before & (F.col("gift_date") >= F.add_months(start, -12))
    known = F.when(before, F.col("gift_date"))
    signs = {
        "lines": F.log1p(F.count_if(before)),
        "recent_lines": F.log1p(F.count_if(recent)),
        "years_with_gifts": F.size(F.collect_set(F.year(known))),
        "days_since": F.log1p(F.datediff(start, F.max(known))),
        "days_known": F.log1p(F.datediff(start, F.min(known))),
    }
    gave = F.coalesce(F.bool_or(F.year("gift_date") == year), F.lit(False))
    return [F.struct(*[sign.cast("double").alias(name) for name, sign in signs.items()], gave.alias("gave"), F.max(before).alias("known"))]


def return_forecast(lines: DataFrame) -> DataFrame:
    """(patron_id, probability, gave) for every donor with a gift before the latest year.

    lines: paid lines (row_seq, patron_id, gift_date); copies of a line count once,
    lines without an id or a date not at all. gave tells whether the donor gave
    in the latest year. No line of that year influences a probability. If the year
    before has only donors who all gave or all stayed away, their share is everyone's
    probability; without any earlier history it is a half.
    """
    dated = lines.where(F.col("patron_id").isNotNull() & F.col("gift_date").isNotNull())
    dated = dated.select("row_seq", "patron_id", "gift_date").distinct()
    year = dated.agg(F.max(F.year("gift_date"))).first()[0] or 0
    donors = dated.groupBy("patron_id").agg(
        *[c.alias(name) for name, at in (("now", year), ("then", year - 1)) for c in history_before(at)]
    )
    past = donors.where("then.known").select("then.*").withColumn("label", F.col("gave").cast("double"))
    present = donors.where("now.known").select("patron_id", "now.*")
    share, stayed, gave = past.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if stayed == gave:
        return present.select("patron_id", F.lit(0.5 if share is None else share).alias("probability"), "gave")
    assembler = VectorAssembler(inputCols=list(SIGNS), outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(assembler.transform(past).select("features", "label"))
    scored = model.transform(assembler.transform(present))
    return scored.select("patron_id", vector_to_array("probability")[1].alias("probability"), "gave")
