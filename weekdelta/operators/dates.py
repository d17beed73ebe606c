"""Selecting snapshots by date range, explicit dates or recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekdelta.catalog import DATE
from weekdelta.functions.dates import resolve_spec


def filter_date_range(df: DataFrame, spec: str, date_col: str = DATE) -> DataFrame:
    """Rows whose date lies inside the inclusive range ``spec`` (text comparison).

    The bounds are literals, so the filter reaches the Parquet scan and,
    on date-partitioned tables, prunes partitions.
    """
    start, end = resolve_spec(spec)
    return df.where(F.col(date_col).between(start, end))


def filter_dates(df: DataFrame, dates, date_col: str = DATE) -> DataFrame:
    """Rows taken on one of ``dates`` exactly; an empty set selects nothing."""
    dates = sorted(set(dates))
    if not dates:
        return df.where(F.lit(False))
    return df.where(F.col(date_col).isin(dates))


def available_dates(spine: DataFrame, spec: str | None = None) -> DataFrame:
    """Distinct spine dates inside ``spec`` (all dates when None), ascending."""
    d = spine if spec is None else filter_date_range(spine, spec)
    return d.select(DATE).distinct().orderBy(DATE)


def collect_dates(spine: DataFrame, spec: str | None = None) -> list[str]:
    """The report dates, ascending.

    Only the distinct dates reach the driver: one per weekly snapshot, so
    the list is bounded by the calendar, not by the data volume. It fixes
    the report layout.
    """
    return [r[0] for r in available_dates(spine, spec).collect()]


def newest_dates(spine: DataFrame, n: int) -> list[str]:
    """The ``n`` greatest distinct spine dates, ascending (a top-n of a distinct list)."""
    if n <= 0:
        return []
    rows = spine.select(DATE).distinct().orderBy(F.col(DATE).desc()).limit(n).collect()
    return sorted(r[0] for r in rows)


def latest_n_snapshots(spine: DataFrame, n: int = 4) -> DataFrame:
    """Spine rows of the newest ``n`` snapshot dates, the weekly comparison window."""
    return filter_dates(spine, newest_dates(spine, n))


def resolve_date_range(spine: DataFrame, spec: str) -> DataFrame:
    """One row: the resolved bounds and how many spine dates fall between them."""
    start, end = resolve_spec(spec)
    held = filter_date_range(spine, spec).agg(F.count_distinct(DATE).alias("dates_held"))
    return held.select(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.col("dates_held").cast("bigint").alias("dates_held"),
    )
