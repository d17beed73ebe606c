"""Slices of many dates side by side."""

from collections import Counter

from weekdelta.plans import reports


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_year_of_slices_equals_the_pivot_without_a_shuffle_for_each_date(spark, sf001):
    year = reports.align_snapshots(spark, sf001, "20250101-1231", buckets=4)
    pivot = reports.pivot_snapshots(spark, sf001, "20250101-1231")
    rows = lambda df: Counter((r.code, r.name, r.sector, tuple(r.cells.items())) for r in df.collect())
    assert shuffles(year) == shuffles(reports.align_snapshots(spark, sf001, "20251215-1231", buckets=4)) == 0
    found = rows(year)
    assert found == rows(pivot)
    assert len(next(iter(found))[3]) == 27 * 52
