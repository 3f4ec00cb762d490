"""The return forecast on made-up giving histories."""

import datetime as dt

from donorflow.operators.forecast import return_forecast

SCHEMA = "row_seq long, patron_id long, gift_date date"


def history(returning):
    """Gifts of 200 donors: odd ids give every year, even ones gave once in 2019; `returning` of them give in 2023."""
    gifts = [(donor, year) for donor in range(1, 201) for year in (range(2019, 2023) if donor % 2 else [2019])]
    gifts += [(donor, 2023) for donor in returning]
    lines = [(i, donor, dt.date(year, 5, 1 + donor % 28)) for i, (donor, year) in enumerate(gifts)]
    return lines + lines[:50] + [(9001, None, dt.date(2022, 1, 1)), (9002, 5, None), (9003, 777, dt.date(2023, 2, 2))]


def forecast(spark, lines):
    return {r.patron_id: (r.probability, r.gave) for r in return_forecast(spark.createDataFrame(lines, SCHEMA)).collect()}


def test_regular_donors_are_likelier_and_the_last_year_is_not_used(spark):
    found, other = forecast(spark, history([1, 2, 3])), forecast(spark, history(range(50, 120)))
    assert set(found) == set(range(1, 201))
    assert [donor for donor, (_, gave) in sorted(found.items()) if gave] == [1, 2, 3]
    assert min(found[d][0] for d in range(1, 201, 2)) > 0.9 and max(found[d][0] for d in range(2, 201, 2)) < 0.1
    assert all(abs(found[d][0] - other[d][0]) < 1e-6 for d in found)


def test_short_histories(spark):
    assert forecast(spark, []) == {}
    assert forecast(spark, [(1, 1, dt.date(2022, 1, 1))]) == {}
    assert forecast(spark, [(1, 1, dt.date(2022, 1, 1)), (2, 1, dt.date(2023, 1, 1))]) == {1: (0.5, True)}
