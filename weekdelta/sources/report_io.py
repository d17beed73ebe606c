"""Publishing reports so that readers always see one whole version.

An output folder holds one subfolder per written version and a
``_commits`` folder with one empty marker per finished version. A writer
writes its version completely, then creates its marker; readers take the
newest marked version. Publication is therefore all-or-nothing on any
Hadoop-compatible store, and earlier versions are never touched. A report
that turns out to have no rows is not committed: its version folder, just
made, is removed again. A table may become empty.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekdelta.catalog import (CODE, COLUMN_LABELS, DATE, EQUITY_CATALOG, IDENTITY, REPORT_DATES, URL_COLUMNS,
                               Catalog)
from weekdelta.functions.numbers import as_text
from weekdelta.operators.reshape import HEADER, from_wide, to_colored_wide, to_wide

COMMITS = "_commits"
# Kept tables grow for years: they take about half the space of Spark's usual compression.
COMPACT = {"compression": "zstd"}

# CSV options for text that must round-trip unchanged: no trimming, empty
# text written as an empty field, quotes doubled inside quoted fields.
CSV_WRITE = {"header": "true", "emptyValue": "", "nullValue": "", "escape": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "encoding": "UTF-8"}
# Line breaks inside a text stay in its cell.
CSV_READ = {"header": "true", "inferSchema": "false", "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8"}


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _child(spark, path: str, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/" + name)


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_version(spark: SparkSession, path: str) -> str | None:
    """Path of the newest finished version under ``path``, or None when it has none."""
    fs, root = _fs(spark, path)
    commits = _child(spark, path, COMMITS)
    if not fs.exists(commits):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits))
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def read_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All finished versions under ``path`` together, for tables that each run adds to."""
    fs, _ = _fs(spark, path)
    commits = _child(spark, path, COMMITS)
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits)) if fs.exists(commits) else []
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{name}" for name in names])


def resolve_readable(spark: SparkSession, path: str) -> str:
    """The folder to read: the committed version, or ``path`` itself for plain folders."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        raise FileNotFoundError(f"no report at {path}")
    return committed_version(spark, path) or path


def publish(spark: SparkSession, df: DataFrame, path: str, fmt: str, options=None,
            may_be_empty: bool = False, partition_by: tuple[str, ...] = ()) -> str | None:
    """Write ``df`` as a new version under ``path`` and commit it, if it has rows or ``may_be_empty``.

    Returns the committed version folder, or None when nothing was published.
    """
    fs, _ = _fs(spark, path)
    version = new_version()
    target = f"{path.rstrip('/')}/{version}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).partitionBy(*partition_by).save(target)
    if not may_be_empty and spark.read.format(fmt).options(**(options or {})).load(target).isEmpty():
        # Remove only what this run created.
        fs.delete(_child(spark, path, version), True)
        return None
    marker = _child(spark, f"{path.rstrip('/')}/{COMMITS}", version)
    fs.create(marker, False).close()
    return target


def write_report(spark: SparkSession, report: DataFrame, path: str, dates,
                 catalog: Catalog = EQUITY_CATALOG, fmt: str = "parquet") -> str | None:
    """Publish the report in its wide layout (7 + 27·|dates| columns), NULLs kept.

    With no dates nothing is read or written; with no rows the folder is
    left exactly as it was.
    """
    if not dates:
        return None
    wide = to_wide(report, dates, catalog)
    options = CSV_WRITE if fmt == "csv" else None
    return publish(spark, wide, path, fmt, options)


def stringify_cells(report: DataFrame) -> DataFrame:
    """Every value as text, NULL as empty text, in cells values too."""
    return report.select(
        *[as_text(F.col(c)).alias(c) for c in (REPORT_DATES, *IDENTITY)],
        F.transform_values("cells", lambda _k, v: as_text(v)).alias("cells"),
        *[as_text(F.col(c)).alias(c) for c in URL_COLUMNS])


def publish_report_text(spark: SparkSession, report: DataFrame, path: str, dates,
                        catalog: Catalog = EQUITY_CATALOG) -> str | None:
    """Header-first delimited text, every cell a string, replacing the previous publication."""
    if not dates:
        return None
    return publish(spark, to_wide(stringify_cells(report), dates, catalog), path, "csv", CSV_WRITE)


def publish_colored_sheet(spark: SparkSession, marked: DataFrame, path: str, dates,
                          catalog: Catalog = EQUITY_CATALOG) -> str | None:
    """The report with its colours as header-first text, every cell a string, replacing the previous sheet."""
    if not dates:
        return None
    wide = to_colored_wide(marked, dates, catalog)
    return publish(spark, wide.select(*[as_text(F.col(f"`{c}`")).alias(c) for c in wide.columns]), path, "csv", CSV_WRITE)


def read_wide(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The published wide report as written: header names, all text, nothing inferred."""
    folder = resolve_readable(spark, path)
    if fmt == "csv":
        return spark.read.options(**CSV_READ).csv(folder)
    return spark.read.format(fmt).load(folder)


def read_version(spark: SparkSession, version: str, fmt: str) -> DataFrame:
    """One committed version in map form."""
    return from_wide(spark.read.options(**(CSV_READ if fmt == "csv" else {})).format(fmt).load(version))


def read_report(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A published report in map form; a missing folder fails."""
    return from_wide(read_wide(spark, path, fmt))


def read_report_cells(spark: SparkSession, folder: str, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """Every metric cell of many text reports, whatever dates each of them covers.

    Reports lie in ``folder/published_on=<date>``. All files are read together by
    position; the header rows among them tell what the positions of their report mean.
    Rows are dealt out by code before they become cells, so that grouping cells by code needs no other shuffle.
    """
    mark = COLUMN_LABELS[REPORT_DATES]
    headers = spark.read.text(folder).where(F.col("value").startswith(mark + ","))
    width = headers.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    places = [f"c{i}" for i in range(width)]
    rows = (spark.read.options(**{**CSV_READ, "header": "false"})
            .schema(", ".join(f"{c} string" for c in (*places, "published_on"))).csv(folder)
            .select("published_on", F.array(*places).alias("texts")))
    is_header = F.col("texts")[0] == mark
    names = rows.where(is_header).select("published_on", F.transform("texts", as_text).alias("names")).distinct()
    metrics = F.create_map(*[F.lit(x) for m in catalog.metrics for x in (m.label, m.name)])

    def cell(name: Column, i: Column) -> Column:
        return F.struct(F.element_at(metrics, F.regexp_extract(name, HEADER, 1)).alias("metric"),
                        F.regexp_extract(name, HEADER, 2).alias(DATE), F.get("texts", i).alias("raw"))

    def text(label: str) -> Column:
        found = F.get("texts", (F.array_position("names", label) - 1).cast("int"))
        return F.when(found != "", found)

    # One header for each report: as many as the calendar allows.
    headed = F.broadcast(names)
    return (rows.where(~is_header).join(headed, "published_on")
            .select("published_on", *[text(COLUMN_LABELS[k]).alias(k) for k in IDENTITY], "texts")
            .repartition(CODE).join(headed, "published_on")
            .select("published_on", *IDENTITY, F.inline(F.transform("names", cell)))
            .where("metric is not null"))


def write_dated(df: DataFrame, path: str) -> None:
    """Write a table partitioned by date, replacing only the dates present in ``df``.

    A row without a code stands for a date that has become empty. Readers leave such rows out.
    """
    (df.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **COMPACT)
       .partitionBy(DATE).parquet(path))


def replace_dates(spark: SparkSession, df: DataFrame, path: str, dates, start: str = "", end: str = "9") -> DataFrame:
    """Make ``df``, which has rows on ``dates``, the stored rows from ``start`` to ``end``; returns the stored table."""
    fs, root = _fs(spark, path)
    held = [f.getPath().getName().removeprefix(f"{DATE}=") for f in fs.listStatus(root)] if fs.exists(root) else []
    emptied = sorted({d for d in held if d.isdigit() and start <= d <= end} - set(dates))
    markers = spark.createDataFrame([(d,) for d in emptied], f"{DATE} string")
    write_dated(df.unionByName(markers, allowMissingColumns=True) if emptied else df, path)
    return spark.read.schema(df.schema).parquet(path).where(F.col(CODE).isNotNull()).select(*df.columns)
