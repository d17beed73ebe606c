"""Report jobs: each takes a session and the folder holding the four tables.

Every job reads ``listings``, ``valuations``, ``fin_ratios`` and
``scorecards`` from ``<root>/<table>.parquet`` with declared all-text
schemas, validates its range spec before touching data, and returns a
lazy DataFrame. The only value collected to the driver is the list of
report dates, which fixes the report layout and is bounded by the
calendar (one per weekly snapshot), not by the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekdelta.catalog import (CODE, COLUMN_LABELS, DATE, EQUITY_CATALOG, IDENTITY, REPORT_DATES, SPINE,
                               URL_COLUMNS, Catalog)
from weekdelta.functions import numbers as N
from weekdelta.functions.dates import resolve_spec
from weekdelta.operators import compare as C
from weekdelta.operators import dates as D
from weekdelta.operators import merge as M
from weekdelta.operators import reshape as R
from weekdelta.session import output_path
from weekdelta.sources import report_io as IO
from weekdelta.sources.tables import read_all, scan_snapshots as _scan

# The report window used when a job is given none: the last quarter of 2025.
DEFAULT_SPEC = "20251001-1231"


def load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_all(spark, root)


# ---------------------------------------------------------------- building blocks

def build_report(tables, dates, catalog: Catalog = EQUITY_CATALOG, by_code: bool = False,
                 stacked: bool = False) -> DataFrame:
    """The comparison report over ``dates``: labelled cells, latest links, sorted rows."""
    spark = tables[SPINE].sparkSession
    if not dates:
        return empty_report(spark)
    panel = M.merged_panel(tables, None, catalog, dates=dates)
    spine_rows = D.filter_dates(tables[SPINE], dates)
    links = M.latest_links(spine_rows)
    if by_code:
        rows = R.choose_rows(panel, dates, catalog, keys=(CODE,), stacked=stacked)
        names = M.latest_panel_row(panel.select(CODE, DATE, "name", "sector"))
        rows = rows.join(names.select(CODE, "name", "sector"), CODE, "left")
    else:
        rows = R.choose_rows(panel, dates, catalog, stacked=stacked)
    rows = R.sort_report(M.attach_latest(rows, links))
    return R.layout_report(R.lay_cells(rows, dates, catalog, labelled=True), dates)


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "report_dates string, code string, name string, sector string, "
                                     "cells map<string,string>, url_val string, url_quote string, url_fin string")


def committed(spark: SparkSession, version: str | None, fmt: str) -> DataFrame:
    """The report that a run committed as ``version``, sorted; no rows when it committed none."""
    if version is None:
        return empty_report(spark)
    return R.sort_report(IO.read_version(spark, version, fmt))


def report_for_spec(spark, root, spec, catalog=EQUITY_CATALOG, by_code=False):
    resolve_spec(spec)
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE], spec)
    return build_report(tables, dates, catalog, by_code), dates


# ---------------------------------------------------------------- scans and date selection

def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _scan(load(spark, root))


def resolve_date_range(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return D.resolve_date_range(load(spark, root)[SPINE], spec)


def filter_date_range(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return D.filter_date_range(load(spark, root)[SPINE], spec)


def filter_dates(spark: SparkSession, root: str, dates=None) -> DataFrame:
    spine = load(spark, root)[SPINE]
    if dates is None:
        dates = D.newest_dates(spine, 2)
    return D.filter_dates(spine, dates)


def available_dates(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return D.available_dates(load(spark, root)[SPINE], spec)


def latest_n_snapshots(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return D.latest_n_snapshots(load(spark, root)[SPINE], n)


# ---------------------------------------------------------------- panel

def project_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return M.project_metrics(t["valuations"], t["fin_ratios"])


def merged_panel(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return M.merged_panel(load(spark, root), spec)


def latest_links(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return M.latest_links(load(spark, root)[SPINE], spec)


def attach_latest_links(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return M.attach_latest_links(load(spark, root), spec)


def panel_cells(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return R.panel_cells(M.merged_panel(load(spark, root), spec))


def _valued_cells(spark, root, spec, percent_only=False):
    cells = panel_cells(spark, root, spec)
    pct = F.col("metric").isin(EQUITY_CATALOG.percent_names)
    if percent_only:
        return cells.where(pct).withColumn("value", N.percent_value(F.col("raw")))
    return cells.withColumn("value", N.metric_value(F.col("raw"), pct))


def normalize_percent(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return _valued_cells(spark, root, spec, percent_only=True)


def coerce_numeric(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return _valued_cells(spark, root, spec)


def format_numbers(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    cells = _valued_cells(spark, root, spec)
    return cells.withColumn("display", N.display_text(F.col("value"), F.col("raw")))


def typed_panel(spark: SparkSession, root: str, spec: str | None = None, out: str | None = None) -> DataFrame:
    """The panel with every metric as an exact number, stored as a date-partitioned table.

    Rerunning replaces only the dates of the range; those that no longer have rows become empty.
    """
    bounds = resolve_spec(spec) if spec is not None else ()
    tables = load(spark, root)
    # Dealt out by date while they are texts, rows make a few files a date, not one for each task.
    typed = N.typed_metrics(M.merged_panel(tables, spec).hint("rebalance", DATE), EQUITY_CATALOG)
    out = out or output_path(spark, root, "typed_panel")
    stored = IO.replace_dates(spark, typed, out, D.collect_dates(tables[SPINE], spec), *bounds)
    return stored if spec is None else D.filter_date_range(stored, spec)


def security_history(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """One code's cells over every date, with numeric values; the code filter reaches every scan.

    Without a code, the smallest listed code is shown.
    """
    tables = load(spark, root)
    if code is None:
        code = tables[SPINE].agg(F.min(CODE)).first()[0]
    tables = {k: v.where(F.col(CODE) == F.lit(code)) for k, v in tables.items()}
    cells = R.panel_cells(M.merged_panel(tables))
    pct = F.col("metric").isin(EQUITY_CATALOG.percent_names)
    return cells.select(DATE, "name", "sector", "metric", "raw",
                        N.metric_value(F.col("raw"), pct).alias("value"))


def latest_snapshot_per_code(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_panel_row(M.merged_panel(load(spark, root)))


# ---------------------------------------------------------------- reshaping

def pivot_snapshots(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE], spec)
    return R.pivot_snapshots(M.merged_panel(tables, spec), dates)


def align_snapshots(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC, buckets: int = 32) -> DataFrame:
    """Per-date slices of the panel joined side by side on the identity, NULL matching NULL.

    The panel is stored once as a table by date, in ``buckets`` by identity. Each slice then reads only its own rows,
    and all slices join bucket by bucket: one shuffle whatever the number of dates. One date's part of a bucket should
    fit a task. The table stays in the catalog as long as the result is in use.
    """
    resolve_spec(spec)
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE], spec)
    names = EQUITY_CATALOG.names
    if not dates:
        return pivot_snapshots(spark, root, spec)
    # JSON tells NULL from text, so equal identities are those with equal text here.
    identity = F.to_json(F.array(*IDENTITY)).alias("identity")
    table = f"weekdelta_slices_{uuid.uuid4().hex}"
    (M.merged_panel(tables, spec).select(identity, DATE, *IDENTITY, F.array(*names).alias("row"))
     .repartition(buckets, "identity").write.partitionBy(DATE).bucketBy(buckets, "identity").sortBy("identity")
     .option("path", output_path(spark, root, "slices", table)).saveAsTable(table))
    stored = spark.table(table)
    # Left joins from the list of all identities keep its partitioning, which full outer joins would lose.
    aligned = stored.select("identity", *IDENTITY).distinct()
    for d in dates:
        rows = stored.where(F.col(DATE) == d).select("identity", F.col("row").alias(f"row_{d}"))
        aligned = aligned.join(rows.hint("merge"), "identity", "left")
    blank = F.array_repeat(F.lit(None).cast("string"), len(names))
    values = F.flatten(F.array(*[F.coalesce(f"row_{d}", blank) for d in sorted(dates, reverse=True)]))
    keys = F.array(*[F.lit(k) for k in R.cell_keys(dates, names)])
    return aligned.select(*IDENTITY, F.map_from_arrays(keys, values).alias("cells"))


def label_columns(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return R.label_columns(pivot_snapshots(spark, root, spec))


def layout_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE], spec)
    labelled = R.label_columns(R.pivot_snapshots(M.merged_panel(tables, spec), dates))
    links = M.latest_links(tables[SPINE], spec)
    return R.layout_report(M.attach_latest(labelled, links), dates)


def sort_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return R.sort_report(report_for_spec(spark, root, spec)[0])


def unpivot_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return R.unpivot_report(report_for_spec(spark, root, spec)[0])


def stringify_cells(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return IO.stringify_cells(report_for_spec(spark, root, spec)[0])


# ---------------------------------------------------------------- reports and publication

def comparison_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC,
                      out: str | None = None) -> DataFrame:
    """The report for ``spec``, published wide to ``out``; returned in map form."""
    report, dates = report_for_spec(spark, root, spec)
    version = IO.write_report(spark, report, out or output_path(spark, root, "comparison_report"), dates)
    return committed(spark, version, "parquet")


def comparison_report_by_code(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC,
                              out: str | None = None) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec, by_code=True)
    version = IO.write_report(spark, report, out or output_path(spark, root, "comparison_report_by_code"), dates)
    return committed(spark, version, "parquet")


def latest_weeks_report(spark: SparkSession, root: str, n: int = 4, out: str | None = None) -> DataFrame:
    """The weekly run: the report over the newest ``n`` dates, written with its annotated cells."""
    tables = load(spark, root)
    dates = D.newest_dates(tables[SPINE], n)
    out = out or output_path(spark, root, "latest_weeks_report")
    version = IO.write_report(spark, build_report(tables, dates), out + "/table", dates)
    report = committed(spark, version, "parquet")
    if text := IO.publish_report_text(spark, report, out + "/report", dates):
        IO.publish(spark, C.annotate_cells(IO.read_version(spark, text, "csv")), out + "/cells", "parquet")
    return report


def full_history_report(spark: SparkSession, root: str) -> DataFrame:
    """The report over every date held.

    Over hundreds of dates, one row for every choice among repeated rows
    would be too many to write. Here an identity has as many rows as its
    fullest date, and every panel row stands in one of them.
    """
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE])
    return build_report(tables, dates, stacked=True)


def write_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC, out: str | None = None) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec)
    out = out or output_path(spark, root, "write_report")
    return committed(spark, IO.write_report(spark, report, out, dates), "parquet")


def publish_report_text(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC,
                        out: str | None = None) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec)
    out = out or output_path(spark, root, "publish_report_text")
    return IO.stringify_cells(committed(spark, IO.publish_report_text(spark, report, out, dates), "csv"))


def read_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC, out: str | None = None) -> DataFrame:
    out = out or output_path(spark, root, "publish_report_text")
    report, dates = report_for_spec(spark, root, spec)
    return committed(spark, IO.publish_report_text(spark, report, out, dates), "csv")


def annotate_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC, out: str | None = None) -> DataFrame:
    """Publish, read back, and annotate every metric cell; the cells are written too."""
    out = out or output_path(spark, root, "annotate_report")
    report, dates = report_for_spec(spark, root, spec)
    version = IO.publish_report_text(spark, report, out + "/report", dates)
    if version is None:
        return C.annotate_cells(empty_report(spark))
    cells = C.annotate_cells(IO.read_version(spark, version, "csv"))
    return spark.read.schema(cells.schema).parquet(IO.publish(spark, cells, out + "/cells", "parquet", may_be_empty=True))


def highlight_report(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return C.highlight_report(report_for_spec(spark, root, spec)[0])


def publish_colored_sheet(spark: SparkSession, root: str, n: int = 4, out: str | None = None) -> DataFrame:
    """The sheet of the newest ``n`` dates: display texts, each with its colour beside it, as written."""
    tables = load(spark, root)
    dates = D.newest_dates(tables[SPINE], n)
    marked = C.highlight_report(build_report(tables, dates), displayed=True)
    version = IO.publish_colored_sheet(spark, marked, out or output_path(spark, root, "colored_sheet"), dates)
    if version is None:
        return spark.createDataFrame([], "headers array<string>, values array<string>")
    sheet = spark.read.options(**IO.CSV_READ).csv(version)
    return R.sort_report(sheet, [COLUMN_LABELS[k] for k in IDENTITY]).select(
        F.array(*[F.lit(c) for c in sheet.columns]).alias("headers"),
        F.array(*[N.as_text(F.col(f"`{c}`")) for c in sheet.columns]).alias("values"))


def report_summary(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec)
    d = len(dates)
    return report.agg(F.count(F.lit(1)).alias("report_rows")).select(
        "report_rows", F.lit(d).cast("int").alias("dates"),
        F.lit(54 * max(d - 1, 0)).cast("int").alias("rules"))


# ---------------------------------------------------------------- signals

def previous_snapshot(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return C.previous_snapshot(report_for_spec(spark, root, spec)[0])


def change_signals(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    return C.change_signals(report_for_spec(spark, root, spec)[0])


def snapshot_diff(spark: SparkSession, root: str, d_old: str | None = None,
                  d_new: str | None = None) -> DataFrame:
    """Rises and falls between two dates, ignoring the dates between them.

    A missing ``d_new`` is the newest date, a missing ``d_old`` the last one before ``d_new``.
    """
    tables = load(spark, root)
    if d_old is None or d_new is None:
        held = D.collect_dates(tables[SPINE])
        d_new = d_new or max(held, default=None)
        d_old = d_old or max((d for d in held if d < (d_new or "")), default=None)
    chosen = [d for d in (d_old, d_new) if d is not None]
    held = set(D.collect_dates(D.filter_dates(tables[SPINE], chosen)))
    dates = sorted(held) if len(chosen) == 2 and set(chosen) <= held else []
    signals = C.change_signals(build_report(tables, dates))
    return (signals.where((F.col(DATE) == (d_new or "")) & F.col("direction").isNotNull())
            .select(*IDENTITY, "metric", F.col("prev_value").alias("old_value"),
                    F.col("value").alias("new_value"), "direction"))


def signal_counts(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec)
    s = C.change_signals(report).where(F.col("prev_date").isNotNull())
    return s.groupBy(DATE, "metric").agg(
        F.count(F.when(F.col("direction") == "up", 1)).alias("ups"),
        F.count(F.when(F.col("direction") == "down", 1)).alias("downs"))


def signal_counts_by_sector(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec)
    cells = C.add_signals(C.report_cells(report)).where(F.col("prev_date").isNotNull())
    return (cells.groupBy(DATE, "sector").agg(
        F.count(F.when(F.col("direction") == "up", 1)).alias("ups"),
        F.count(F.when(F.col("direction") == "down", 1)).alias("downs")))


def security_signal_summary(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    report, dates = report_for_spec(spark, root, spec)
    if not dates:
        return spark.createDataFrame([], "code string, name string, sector string, ups bigint, downs bigint")
    newest = max(dates)
    s = C.change_signals(report).where(F.col(DATE) == newest)
    return s.groupBy(*IDENTITY).agg(
        F.count(F.when(F.col("direction") == "up", 1)).alias("ups"),
        F.count(F.when(F.col("direction") == "down", 1)).alias("downs"))
