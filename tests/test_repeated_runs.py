"""Jobs that keep tables: second runs, other input folders, empty ranges and late data.

The rows are made up for the tests.
"""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from weekdelta.catalog import TABLE_COLUMNS
from weekdelta.operators import merge as M
from weekdelta.operators import reshape as R
from weekdelta.plans import checks, reports
from weekdelta.sources import report_io as IO
from weekdelta.streaming import jobs as S

NO_DATES = "20300101-0131"


def test_each_input_folder_has_its_own_outputs(spark, data_dir, sf001):
    S.latest_links_upsert(spark, f"{data_dir}/odd")
    found = S.latest_links_upsert(spark, sf001)
    assert found.count() == reports.load(spark, sf001)["listings"].select("code").distinct().count()


@pytest.mark.parametrize("job", [reports.write_report, reports.publish_report_text, reports.read_report,
                                 reports.annotate_report, reports.comparison_report])
def test_empty_range_gives_no_rows_and_keeps_earlier_reports(spark, sf001, scratch, job):
    assert job(spark, sf001, NO_DATES, out=scratch + "/new").count() == 0
    out = scratch + "/used"
    assert job(spark, sf001, "20251201-1231", out=out).count() > 0
    folder = out + "/report" if job is reports.annotate_report else out
    before = IO.committed_version(spark, folder)
    assert job(spark, sf001, NO_DATES, out=out).count() == 0
    assert IO.committed_version(spark, folder) == before


def test_stacked_report_holds_every_panel_row_once(spark):
    panel = spark.createDataFrame(
        [("20250106", "1", "A", None, "5"), ("20250106", "1", "A", None, "5"), ("20250106", "1", "A", None, "6"),
         ("20250113", "1", "A", None, "7")], "target_date string, code string, name string, sector string, price string")
    metrics = {m: F.lit(None).cast("string") for m in reports.EQUITY_CATALOG.names if m != "price"}
    rows = R.pivot_snapshots(panel.withColumns(metrics), ["20250106", "20250113"], stacked=True).collect()
    assert sorted((r.cells["price_20250106"], r.cells["price_20250113"] or "") for r in rows) \
        == [("5", ""), ("5", "7"), ("6", "")]


def test_full_history_keeps_all_rows_of_an_odd_folder(spark, data_dir):
    root = f"{data_dir}/odd"
    panel = M.merged_panel(reports.load(spark, root))
    fullest = panel.groupBy("code", "name", "sector", "target_date").count() \
        .groupBy("code", "name", "sector").agg(F.max("count").alias("n")).agg(F.sum("n")).first()[0]
    assert reports.full_history_report(spark, root).count() == fullest


def test_sectors_without_any_value_are_counted(spark, sf001):
    found = {(r.target_date, r.sector) for r in reports.signal_counts_by_sector(spark, sf001).collect()}
    report = reports.unpivot_report(spark, sf001)
    first = report.agg(F.min("target_date")).first()[0]
    expected = {tuple(r) for r in report.select("target_date", "sector").distinct().collect()}
    assert found == {(d, s) for d, s in expected if d != first}


def deliver(spark, folder, deliveries):
    rows = [(name, datetime.fromisoformat(at), i, line) for name, at, lines in deliveries for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no long, line string") \
        .write.mode("overwrite").parquet(folder + "/feed_lines.parquet")


def snapshots(spark, folder, listings, **feeds):
    """Writes the four tables; a row gives the first columns, the rest are NULL."""
    for table, columns in TABLE_COLUMNS.items():
        rows = listings if table == "listings" else feeds.get(table, [])
        spark.createDataFrame([(*r, *[None] * (len(columns) - len(r))) for r in rows], ", ".join(f"{c} string" for c in columns)) \
            .write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("job", [reports.typed_panel, checks.history_cells])
def test_dates_that_left_the_input_leave_the_stored_table(spark, scratch, job):
    snapshots(spark, scratch, [("20250106", "1001", "A"), ("20250113", "1001", "A")])
    assert {r.target_date for r in job(spark, scratch, out=scratch + "/out").collect()} == {"20250106", "20250113"}
    snapshots(spark, scratch, [("20250113", "1001", "A")])
    assert {r.target_date for r in job(spark, scratch, out=scratch + "/out").collect()} == {"20250113"}
    if job is reports.typed_panel:  # A range leaves other dates alone.
        snapshots(spark, scratch, [("20250120", "1001", "A")])
        assert job(spark, scratch, "20250120", out=scratch + "/out").count() == 1
        snapshots(spark, scratch, [])
        assert job(spark, scratch, "20250113", out=scratch + "/out").count() == 0
        assert [r.target_date for r in spark.read.parquet(scratch + "/out").where("code is not null").collect()] == [20250120]


def test_line_breaks_stay_in_their_cell(spark, scratch):
    # Made-up names.
    names = ["two\nlines", "carriage\rreturn", "both\r\nof them"]
    snapshots(spark, scratch, [("20251006", str(i), name) for i, name in enumerate(names)])
    for job in (reports.publish_report_text, reports.read_report):
        assert [r.name for r in job(spark, scratch).collect()] == names
    assert Counter(r.name for r in reports.annotate_report(spark, scratch).collect()) == dict.fromkeys(names, 27)
    assert [r["values"][2] for r in reports.publish_colored_sheet(spark, scratch).collect()] == names


def test_rows_without_a_text_stand_after_the_others(spark, scratch):
    prices = [None, "2", "1"]
    snapshots(spark, scratch, [("20251006", "1", "A")], valuations=[("20251006", "1", "S", p, "7") for p in prices])
    found = reports.full_history_report(spark, scratch).collect()
    assert len(found) == 3 and {r.cells["予想PER_20251006"] for r in found} == {"7"}
    panel = M.merged_panel(reports.load(spark, scratch))
    rows = R.pivot_snapshots(panel.unionByName(panel.where("price = '2'").withColumn("target_date", F.lit("20251013"))),
                             ["20251006", "20251013"], stacked=True).collect()
    assert {(r.cells["price_20251006"], r.cells["price_20251013"]) for r in rows} == {("1", "2"), ("2", None), (None, None)}
