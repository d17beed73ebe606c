"""Reshaping between the long panel and the wide, one-row-per-identity report.

The wide report is held as a map column ``cells`` keyed ``<metric>_<date>``
(or ``<label>_<date>`` once labelled), so its Spark schema does not depend
on how many dates it spans; the flat layout with one column per key is
produced only when writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.catalog import (CODE, COLUMN_LABELS, DATE, EQUITY_CATALOG, IDENTITY, REPORT_DATES,
                               URL_COLUMNS, Catalog)

HEADER = r"^(.*)_([0-9]{8})$"


def cell_keys(dates, names) -> list[str]:
    """Report keys, newest date first and catalog order inside each date."""
    return [f"{n}_{d}" for d in sorted(dates, reverse=True) for n in names]


def _str_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def pivot_snapshots(panel: DataFrame, dates, catalog: Catalog = EQUITY_CATALOG,
                    keys=IDENTITY, stacked: bool = False, labelled: bool = False) -> DataFrame:
    """One row per identity with a ``cells`` map holding every metric on every date.

    For each identity and date the panel rows are gathered; the output has
    one row per way of choosing one row from every date the identity has,
    so an identity with unique rows gives exactly one row and repeated keys
    multiply as an outer merge would. Values are moved, never combined.
    With ``stacked`` they do not multiply: the first output row holds the first
    row of every date, the second row the second ones, and so on. With ``labelled``
    the keys use report labels (``<label>_<date>``) instead of metric names.

    The panel is hash-partitioned on the code once; both aggregations and the
    later join with the links reuse that partitioning, so the plan has a single exchange whatever the
    number of dates, and a group holds one identity's history, bounded by
    the number of dates.
    """
    if not dates:
        return panel.sparkSession.createDataFrame(
            [], ", ".join(f"{k} string" for k in keys) + ", cells map<string,string>")
    return lay_cells(choose_rows(panel, dates, catalog, keys, stacked), dates, catalog, labelled)


def choose_rows(panel: DataFrame, dates, catalog: Catalog = EQUITY_CATALOG, keys=IDENTITY,
                stacked: bool = False) -> DataFrame:
    """The rows of :func:`pivot_snapshots` with the panel row chosen on each of their dates as ``chosen``.

    They hold no keys and no blank dates, so they are far smaller than with ``cells``. Sort them in this form.
    """
    dates = sorted(set(dates))
    names = catalog.names
    vals = F.array(*[F.col(m).cast("string") for m in names])
    # Rows stand in the order of their texts, NULL after all text.
    rows = F.array_sort(F.collect_list(F.transform(vals, lambda x: F.struct(x.isNull().alias("none"), x.alias("text")))))
    per_date = (panel.where(F.col(DATE).isin(dates))
                .repartition(CODE)
                .groupBy(*keys, DATE).agg(F.transform(rows, lambda r: r["text"]).alias("rows")))
    per_id = per_date.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(DATE).alias("d"), F.col("rows")))).alias("entries"))

    sizes = F.transform("entries", lambda e: F.size(e["rows"]).cast("long"))
    total = F.array_max(sizes) if stacked else F.aggregate(sizes, F.lit(1).cast("long"), lambda a, x: a * x)
    strides = F.aggregate(sizes, F.array(F.lit(1).cast("long")),
                          lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) * x)))
    expanded = (per_id
                .withColumn("_total", total)
                .withColumn("_strides", F.when(F.col("_total") > 1, strides))
                .withColumn("_idx", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_total") - 1))))

    def pick(e, i):
        choice = F.when(F.col("_total") == 1, F.lit(1)).otherwise(
            (F.floor(F.col("_idx").cast("decimal(20,0)")
                     / F.element_at("_strides", i + 1).cast("decimal(20,0)"))
             % F.size(e["rows"])).cast("int") + 1)
        row = F.get(e["rows"], F.col("_idx").cast("int")) if stacked else F.element_at(e["rows"], choice)
        return F.struct(e["d"].alias("d"), row.alias("row"))

    return expanded.select(*keys, F.transform("entries", pick).alias("chosen"))


def lay_cells(rows: DataFrame, dates, catalog: Catalog = EQUITY_CATALOG, labelled: bool = False) -> DataFrame:
    """``cells`` in place of ``chosen``: every metric on every date."""
    names, dates = catalog.labels if labelled else catalog.names, sorted(set(dates))
    n = len(names)
    key_names = F.array(*[F.lit(k) for k in names])
    positions = F.array(*[F.lit(j) for j in range(n)])

    def pairs(e):
        return F.transform(positions, lambda j: F.struct(
            F.concat(F.get(key_names, j), F.lit("_"), e["d"]).alias("key"), F.get(e["row"], j).alias("value")))

    # Cells present in this output row, then laid over the constant map of every key
    # (newest date first, catalog order) so absent dates read as NULL.
    present = F.map_from_entries(F.flatten(F.transform("chosen", pairs)))
    desc_dates = F.array(*[F.lit(d) for d in sorted(dates, reverse=True)])
    all_keys = F.flatten(F.transform(desc_dates, lambda d: F.transform(
        key_names, lambda k: F.concat(k, F.lit("_"), d))))
    blank = F.map_from_arrays(all_keys, F.array_repeat(F.lit(None).cast("string"), n * len(dates)))
    cells = F.map_zip_with(blank, present, lambda _k, _none, v: v)
    return rows.select(*[cells.alias("cells") if c == "chosen" else c for c in rows.columns])


def label_columns(report: DataFrame, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """Rename ``<metric>_<date>`` keys to ``<label>_<date>``; unknown metrics keep their name."""
    labels = _str_map({m.name: m.label for m in catalog.metrics})

    def relabel(k, _v):
        label = F.element_at(labels, F.regexp_extract(k, HEADER, 1))
        return F.when(k.rlike(HEADER) & label.isNotNull(),
                      F.concat(label, F.lit("_"), F.regexp_extract(k, HEADER, 2))).otherwise(k)

    return report.withColumn("cells", F.transform_keys("cells", relabel))


def report_dates_text(dates) -> str:
    return ",".join(sorted(set(dates), reverse=True))


def layout_report(report: DataFrame, dates) -> DataFrame:
    """Report columns in order, with the comma-joined dates (newest first) in front."""
    return report.select(F.lit(report_dates_text(dates)).alias(REPORT_DATES), *IDENTITY, "cells",
                         *URL_COLUMNS)


def sort_report(report: DataFrame, keys=IDENTITY) -> DataFrame:
    """Rows by code, name, sector; ascending by code point, NULLs after all text."""
    return report.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def wide_columns(dates, catalog: Catalog = EQUITY_CATALOG) -> list[str]:
    """Header of the written report: 7 + 27 * |dates| names."""
    return ([COLUMN_LABELS[REPORT_DATES], *[COLUMN_LABELS[k] for k in IDENTITY]]
            + cell_keys(dates, catalog.labels) + list(URL_COLUMNS))


def to_wide(report: DataFrame, dates, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """One column per cells key, headed as in the published report.

    A report's cells stand in the order of :func:`cell_keys`, so each is taken by its place.
    """
    keys = cell_keys(dates, catalog.labels)
    return report.withColumn("_cells", F.map_values("cells")).select(
        F.col(REPORT_DATES).alias(COLUMN_LABELS[REPORT_DATES]),
        *[F.col(k).alias(COLUMN_LABELS[k]) for k in IDENTITY],
        *[F.get("_cells", F.lit(i)).alias(k) for i, k in enumerate(keys)],
        *URL_COLUMNS)


def to_colored_wide(marked: DataFrame, dates, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """The wide layout of a report with ``colors``: each colour column directly after its cell's column.

    The oldest date has no colours, since nothing came before it.
    """
    oldest = min(dates)
    pairs = []
    for key in cell_keys(dates, catalog.labels):
        pairs.append(F.element_at("cells", F.lit(key)).alias(key))
        if not key.endswith(oldest):
            pairs.append(F.element_at("colors", F.lit(f"{key}_color")).alias(f"{key}_color"))
    return marked.select(
        F.col(REPORT_DATES).alias(COLUMN_LABELS[REPORT_DATES]),
        *[F.col(k).alias(COLUMN_LABELS[k]) for k in IDENTITY], *pairs, *URL_COLUMNS)


def from_wide(wide: DataFrame) -> DataFrame:
    """Back to the map form: labelled key columns by name, every other column a cells key."""
    fixed = {COLUMN_LABELS[REPORT_DATES]: REPORT_DATES,
             **{COLUMN_LABELS[k]: k for k in IDENTITY},
             **{u: u for u in URL_COLUMNS}}
    others = [c for c in wide.columns if c not in fixed]
    cells = F.map_from_arrays(F.array(*[F.lit(c) for c in others]),
                              F.array(*[F.col(f"`{c}`").cast("string") for c in others]))
    out = [F.col(f"`{src}`").alias(dst) if src in wide.columns else F.lit(None).cast("string").alias(dst)
           for src, dst in fixed.items()]
    by_name = {dst: c for (src, dst), c in zip(fixed.items(), out)}
    return wide.select(by_name[REPORT_DATES], *[by_name[k] for k in IDENTITY],
                       cells.alias("cells"), *[by_name[u] for u in URL_COLUMNS])


def unpivot_report(report: DataFrame, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """One row per report row and metric key, blanks included.

    A key is a metric cell when it splits at its last underscore into an
    exact catalog label and eight digits; other keys are not metrics.
    """
    names = _str_map({m.label: m.name for m in catalog.metrics})
    ex = report.select(*IDENTITY, F.explode("cells").alias("k", "raw"))
    return (ex.withColumn("metric", F.element_at(names, F.regexp_extract("k", HEADER, 1)))
            .where(F.col("k").rlike(HEADER) & F.col("metric").isNotNull())
            .select(*IDENTITY, "metric", F.regexp_extract("k", HEADER, 2).alias(DATE), "raw"))


def panel_cells(panel: DataFrame, catalog: Catalog = EQUITY_CATALOG, keep=()) -> DataFrame:
    """The panel long: one row per panel row and catalog metric, NULL text kept."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("raw"))
                      for m in catalog.names])
    return panel.select(DATE, *IDENTITY, *keep, F.inline(cells))
