"""Estimates from stored summaries against exact figures of the same gifts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from donorflow.operators import summaries
from donorflow.plans import core, reports


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_shared_donors(spark, data_root, folder):
    donors = defaultdict(set)
    for row in core.paid_donations(spark, f"{data_root}/{folder}").select("campaign", "patron_id").distinct().collect():
        if row.campaign is not None and row.patron_id is not None:
            donors[row.campaign].add(row.patron_id)
    found = {(r.campaign_a, r.campaign_b): (r.both_estimate, r.either_estimate) for r in reports.campaign_donor_overlap(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == set(combinations(sorted(donors), 2))
    for (a, b), (both, either) in found.items():
        exact = len(donors[a] | donors[b])
        allowed = 0 if exact <= 100 else 0.05 * exact
        assert abs(both - len(donors[a] & donors[b])) <= allowed and abs(either - exact) <= allowed


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_of_any_period(spark, data_root, folder):
    amounts = defaultdict(list)
    for row in core.paid_donations(spark, f"{data_root}/{folder}").select("campaign", "gift_date", "amount").collect():
        if row.gift_date is not None and row.amount is not None:
            year = str(row.gift_date.year)
            for period in (year, f"{year}-Q{(row.gift_date.month + 2) // 3}", "all"):
                amounts[row.campaign, period].append(float(row.amount))
    found = {(r.campaign, r.period): r for r in reports.gift_quantiles_any_period(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == amounts.keys()
    for group, values in amounts.items():
        values.sort()
        row, lines = found[group], len(values)
        assert row.lines == lines and row.p25 <= row.p50 <= row.p75 <= row.p90
        for name, q in summaries.QUANTILES.items():
            below, upto = bisect_left(values, row[name]), bisect_right(values, row[name])
            assert below < upto and below <= (q + 0.01) * lines and lines - upto <= (1 - q + 0.01) * lines
