"""The archive of weekly reports against reports built from scratch on the lines landed by each date."""

import pytest
from pyspark.sql import functions as F
from weekdelta.plans import  reports
from weekdelta.sources import report_io as IO

WEEKS = ["20210104", "20210208", "20220110", "20230606"]


def plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_cells_of_old_reports_are_grouped_without_another_shuffle(spark, scratch):
    report = [("日付,コード,株価_20250106",), ("20250106,1,5",)]
    spark.createDataFrame(report, "value string").coalesce(1).write.text(f"{scratch}/reports/published_on=20250113")
    cells = IO.read_report_cells(spark, f"{scratch}/reports").groupBy("target_date", "code", "metric").agg(F.max("raw"))
    assert "hashpartitioning(target_date" not in plan(cells)
    assert [tuple(r) for r in cells.collect()] == [("20250106", "1", "price", "5")]
