"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from compare import duckdb_rows, spark_rows
from weekdelta.plans import checks, reports
from weekdelta.plans.oracles import reference_sql

JOBS = {
    "resolve_date_range": reports.resolve_date_range,
    "filter_date_range": reports.filter_date_range,
    "filter_dates": reports.filter_dates,
    "available_dates": reports.available_dates,
    "latest_n_snapshots": reports.latest_n_snapshots,
    "project_metrics": reports.project_metrics,
    "merged_panel": reports.merged_panel,
    "latest_links": reports.latest_links,
    "attach_latest_links": reports.attach_latest_links,
    "panel_cells": reports.panel_cells,
    "scan_snapshots": reports.scan_snapshots,
    "latest_snapshot_per_code": reports.latest_snapshot_per_code,
    "report_summary": reports.report_summary,
    "missing_feed_rows": checks.missing_feed_rows,
    "orphan_feed_rows": checks.orphan_feed_rows,
    "feed_coverage": checks.feed_coverage,
    "feed_outages": checks.feed_outages,
    "duplicate_keys": checks.duplicate_keys,
    "snapshot_gaps": checks.snapshot_gaps,
    "split_securities": checks.split_securities,
    "name_changes": checks.name_changes,
    "sector_changes": checks.sector_changes,
    "near_miss_codes": checks.near_miss_codes,
}
SQL = reference_sql()


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = spark_rows(JOBS[name](spark, root))
    want = duckdb_rows(SQL[name], root)
    assert sum(want.values()) == sum(got.values())
    assert got == want


@pytest.mark.parametrize("name", ["merged_panel", "duplicate_keys", "name_changes", "near_miss_codes",
                                  "latest_snapshot_per_code", "split_securities", "report_summary"])
def test_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert spark_rows(JOBS[name](spark, root)) == duckdb_rows(SQL[name], root)
