"""Joining the feeds to the link spine, and choosing each code's latest links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekdelta.catalog import (CODE, DATE, EQUITY_CATALOG, FEEDS, IDENTITY, SPINE,
                               URL_COLUMNS, Catalog)
from weekdelta.operators.dates import filter_date_range

JOIN_KEYS = (DATE, CODE)


def project_feed(feed: DataFrame, feed_name: str, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """A feed cut to its keys and catalog metrics, renamed to catalog names."""
    cols = [F.col(DATE), F.col(CODE)]
    if feed_name == "valuations":
        cols.append(F.col("sector"))
    cols += [F.col(m.column).alias(m.name) for m in catalog.for_feed(feed_name)]
    return feed.select(*cols)


def project_metrics(valuations: DataFrame, fin_ratios: DataFrame,
                    catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """Both renamed feeds stacked: the two ``roe`` columns become ``roe_n`` and ``roe_s``."""
    v = project_feed(valuations, "valuations", catalog)
    f = project_feed(fin_ratios, "fin_ratios", catalog)
    return v.unionByName(f, allowMissingColumns=True).select(
        DATE, CODE, "sector",
        *[m.name for m in catalog.metrics if m.feed in ("valuations", "fin_ratios")])


def merged_panel(tables: dict[str, DataFrame], spec: str | None = None,
                 catalog: Catalog = EQUITY_CATALOG, dates=None) -> DataFrame:
    """Spine rows left-joined to each feed on exactly equal ``(target_date, code)``.

    Feed rows without a spine row are dropped; a spine row without a feed
    row gets NULLs; repeated keys multiply as in SQL. The date range is a
    literal filter on the spine that Catalyst also infers for the feeds,
    so every scan reads only the selected dates. All three joins share the
    ``(target_date, code)`` hash partitioning, so the spine side is
    shuffled once.
    """
    spine = tables[SPINE]
    if spec is not None:
        spine = filter_date_range(spine, spec)
    if dates is not None:
        spine = spine.where(F.col(DATE).isin(sorted(set(dates)))) if dates else spine.where(F.lit(False))
    panel = spine.select(DATE, CODE, "name", *URL_COLUMNS)
    for feed in FEEDS:
        panel = panel.join(project_feed(tables[feed], feed, catalog), list(JOIN_KEYS), "left")
    return panel.select(DATE, CODE, "name", "sector", *catalog.names, *URL_COLUMNS)


def _first_by(df: DataFrame, key: str, order: list) -> DataFrame:
    """The first row per ``key`` under ``order``; planned as a per-partition group limit."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_links(spine: DataFrame, spec: str | None = None) -> DataFrame:
    """Each code's three links from its newest spine row in the range.

    NULL or empty links stay as they are. Ties on the newest date go to the
    row whose links sort first by code point, NULLs last.
    """
    rows = spine if spec is None else filter_date_range(spine, spec)
    rows = rows.select(CODE, DATE, *URL_COLUMNS)
    order = [F.col(DATE).desc()] + [F.col(c).asc_nulls_last() for c in URL_COLUMNS]
    return _first_by(rows, CODE, order).select(CODE, *URL_COLUMNS)


def identities(panel: DataFrame, keys=IDENTITY) -> DataFrame:
    """Distinct report identities; ``distinct`` treats NULL as equal to NULL."""
    return panel.select(*keys).distinct()


def attach_latest(report: DataFrame, links: DataFrame) -> DataFrame:
    """Every report row gets the latest links of its code (NULLs when the code has none)."""
    return report.join(links, CODE, "left")


def attach_latest_links(tables: dict[str, DataFrame], spec: str,
                        catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    panel = merged_panel(tables, spec, catalog)
    return attach_latest(identities(panel), latest_links(tables[SPINE], spec)).select(
        *IDENTITY, *URL_COLUMNS)


def latest_panel_row(panel: DataFrame) -> DataFrame:
    """Each code's row with the greatest date; ties go to the row that sorts first, NULLs last."""
    rest = [c for c in panel.columns if c not in (CODE, DATE)]
    order = [F.col(DATE).desc()] + [F.col(c).asc_nulls_last() for c in rest]
    return _first_by(panel, CODE, order).select(*panel.columns)
