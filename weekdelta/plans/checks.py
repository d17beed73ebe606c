"""Data-quality and history jobs over the four dated tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekdelta.catalog import CODE, SPINE
from weekdelta.functions.dates import resolve_spec
from weekdelta.operators import dates as D
from weekdelta.operators import history as H
from weekdelta.operators import merge as M
from weekdelta.operators import quality as Q
from weekdelta.plans.reports import DEFAULT_SPEC, load
from weekdelta.session import output_path
from weekdelta.sources import report_io as IO


def missing_feed_rows(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return Q.missing_feed_rows(load(spark, root), spec)


def orphan_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_feed_rows(load(spark, root))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Q.feed_coverage(load(spark, root))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    return Q.feed_outages(load(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(load(spark, root))


def dedupe_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct rows with copy counts; writes deduplicated tables and a review table of conflicts."""
    tables = load(spark, root)
    out = out or output_path(spark, root, "dedupe_snapshots")
    result = Q.dedupe_snapshots(tables)
    version = IO.publish(spark, result, out + "/rows", "parquet", may_be_empty=True)
    stored = spark.read.schema(result.schema).parquet(version)
    for t in tables:
        IO.publish(spark, tables[t].distinct(), f"{out}/{t}", "parquet", may_be_empty=True)
    IO.publish(spark, stored.where("conflict"), out + "/conflicts", "parquet", may_be_empty=True)
    return stored


def metric_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return Q.metric_parse_failures(load(spark, root))


def near_miss_codes(spark: SparkSession, root: str) -> DataFrame:
    return Q.near_miss_codes(load(spark, root))


def snapshot_gaps(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    spine = load(spark, root)[SPINE]
    return Q.snapshot_gaps(spine, D.collect_dates(spine, spec))


def split_securities(spark: SparkSession, root: str, spec: str = DEFAULT_SPEC) -> DataFrame:
    resolve_spec(spec)
    return Q.split_securities(M.merged_panel(load(spark, root), spec))


def name_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.value_changes(load(spark, root)[SPINE], "name", "old_name", "new_name")


def sector_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.value_changes(load(spark, root)["valuations"], "sector", "old_sector", "new_sector")


def history_signals(spark: SparkSession, root: str) -> DataFrame:
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE])
    return H.history_signals(M.merged_panel(tables), dates)


def history_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Annotated cells of the whole history, stored as a date-partitioned table."""
    tables = load(spark, root)
    dates = D.collect_dates(tables[SPINE])
    cells = H.history_cells(M.merged_panel(tables), dates)
    out = out or output_path(spark, root, "history_cells")
    return IO.replace_dates(spark, cells, out, dates)

