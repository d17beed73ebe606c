"""Rise and fall marks between a report's adjacent dates.

"Previous" is the next older report date, whatever the calendar distance,
and the comparison stays inside one report row. Because every report row
carries all of its cells, the pairing is done within the row: the cells
are sorted by metric and date and each is paired with its neighbour. No
window and no shuffle are needed, and gaps are never bridged, since a
date where the row is blank is still a key of the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekdelta.catalog import DATE, EQUITY_CATALOG, IDENTITY, Catalog
from weekdelta.functions import numbers as N
from weekdelta.operators.reshape import HEADER, _str_map

CELL = "_cell"


def _sorted_cells(catalog: Catalog):
    """Per row: metric cells as structs sorted by metric then date, each with its predecessor."""
    names = _str_map({m.label: m.name for m in catalog.metrics})
    entries = F.transform(F.map_entries("cells"), lambda e: F.struct(
        F.element_at(names, F.regexp_extract(e["key"], HEADER, 1)).alias("metric"),
        F.regexp_extract(e["key"], HEADER, 2).alias("d"),
        e["key"].alias("k"),
        e["value"].alias("raw")))
    found = F.array_sort(F.filter(entries, lambda x: x["metric"].isNotNull() & x["k"].rlike(HEADER)))
    # Every cell is read as a number once, before it meets its neighbour.
    metric_cells = F.transform(found, lambda x: x.withField(
        "value", N.metric_value(x["raw"], x["metric"].isin(catalog.percent_names))))

    def with_prev(x, i):
        prev = F.get(CELL, i - 1)  # NULL for the first element
        same = F.coalesce(prev["metric"] == x["metric"], F.lit(False))
        return F.struct(x["metric"].alias("metric"), x["d"].alias("d"), x["k"].alias("k"),
                        x["raw"].alias("raw"), x["value"].alias("value"),
                        F.when(same, prev["d"]).alias("prev_d"),
                        F.when(same, prev["value"]).alias("prev_value"))

    return metric_cells, with_prev


def report_cells(report: DataFrame, catalog: Catalog = EQUITY_CATALOG, keys=IDENTITY) -> DataFrame:
    """One row per report row and metric cell with value, previous date and previous value."""
    metric_cells, with_prev = _sorted_cells(catalog)
    paired = (report.select(*keys, metric_cells.alias(CELL))
              .select(*keys, F.inline(F.transform(CELL, with_prev))))
    return paired.select(*keys, "metric", F.col("d").alias(DATE), "raw", "value",
                         F.col("prev_d").alias("prev_date"), "prev_value")


def previous_snapshot(report: DataFrame, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    return report_cells(report, catalog).select(
        *IDENTITY, "metric", DATE, "value", "prev_date", "prev_value")


def add_signals(cells: DataFrame) -> DataFrame:
    """``direction`` and ``color`` from ``value`` against ``prev_value``."""
    d = N.direction(F.col("value"), F.col("prev_value"))
    return cells.withColumn("direction", d).withColumn("color", N.direction_color(d))


def change_signals(report: DataFrame, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    return add_signals(previous_snapshot(report, catalog))


def annotate_cells(report: DataFrame, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """Every metric cell with its number, display text and mark against the previous date."""
    cells = add_signals(report_cells(report, catalog))
    return cells.select(*IDENTITY, "metric", DATE, "raw", "value",
                        N.display_text(F.col("value"), F.col("raw")).alias("display"),
                        "direction", "color")


def highlight_report(report: DataFrame, catalog: Catalog = EQUITY_CATALOG, displayed: bool = False) -> DataFrame:
    """The report plus ``colors``: ``<key>_color`` for every cell that has an older date.

    Existing colours are recomputed from the cells, so applying it twice
    gives the same result. With ``displayed`` the metric cells hold their display text.
    """
    metric_cells, with_prev = _sorted_cells(catalog)

    def color_entry(x):
        d = N.direction(x["value"], x["prev_value"])
        return F.struct(F.concat(x["k"], F.lit("_color")).alias("key"),
                        N.direction_color(d).alias("value"))

    base = report.drop("colors") if "colors" in report.columns else report
    with_older = F.filter(F.transform(CELL, with_prev), lambda x: x["prev_d"].isNotNull())
    marked = (base.withColumn(CELL, metric_cells)
              .withColumn("colors", F.map_from_entries(F.transform(with_older, color_entry))))
    if displayed:
        marked = marked.withColumn("cells", F.map_from_entries(F.transform(CELL, lambda x: F.struct(
            x["k"].alias("key"), N.display_text(x["value"], x["raw"]).alias("value")))))
    return marked.drop(CELL)
