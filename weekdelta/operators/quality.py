"""Data-quality checks on the spine and feeds: what the report silently loses.

All comparisons of codes and dates are exact, as in the report's joins.
Every check is a grouping or a semi/anti join on the snapshot key, so
each runs as one or two shuffles with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekdelta.catalog import CODE, DATE, EQUITY_CATALOG, FEEDS, SPINE, TABLES, Catalog
from weekdelta.functions import numbers as N
from weekdelta.operators.dates import filter_date_range
from weekdelta.operators.merge import project_feed

KEY = [DATE, CODE]


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_feed_rows(tables, spec: str) -> DataFrame:
    """Spine keys in the range that a feed does not supply."""
    spine = filter_date_range(tables[SPINE], spec).select(*KEY).distinct()
    parts = []
    for feed in FEEDS:
        have = filter_date_range(tables[feed], spec).select(*KEY)
        parts.append(spine.join(have, KEY, "left_anti").withColumn("feed", F.lit(feed)))
    return _union(parts).select(*KEY, "feed")


def orphan_feed_rows(tables) -> DataFrame:
    """Feed keys no spine row asks for, with their row counts."""
    spine = tables[SPINE].select(*KEY)
    parts = []
    for feed in FEEDS:
        counted = tables[feed].groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(spine, KEY, "left_anti").withColumn("feed", F.lit(feed)))
    return _union(parts).select("feed", *KEY, "rows")


def feed_coverage(tables) -> DataFrame:
    """Per spine date and feed: listed codes, covered codes and their ratio."""
    listed = tables[SPINE].select(*KEY).distinct()
    supplied = _union([tables[f].select(*KEY).distinct().withColumn("feed", F.lit(f)) for f in FEEDS])
    covered = (listed.join(supplied, KEY, "inner")
               .groupBy(DATE, "feed").agg(F.count(F.lit(1)).alias("covered")))
    per_date = (listed.groupBy(DATE).agg(F.count(F.lit(1)).alias("listed"))
                .withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEEDS]))))
    out = per_date.join(covered, [DATE, "feed"], "left").fillna(0, ["covered"])
    return out.select(DATE, "feed", "listed", F.col("covered").cast("bigint").alias("covered"),
                      (F.col("covered") / F.col("listed")).cast("double").alias("coverage"))


def feed_outages(tables) -> DataFrame:
    """Spine dates on which a feed has no row at all."""
    dates = (tables[SPINE].select(DATE).distinct()
             .withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEEDS]))))
    present = _union([tables[f].select(DATE).distinct().withColumn("feed", F.lit(f)) for f in FEEDS])
    return dates.join(present, [DATE, "feed"], "left_anti").select(DATE, "feed")


def _row_copies(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their copy counts; grouping treats NULL as equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_keys(tables) -> DataFrame:
    """Keys with more than one row, and how many distinct rows they hold."""
    parts = []
    for t in TABLES:
        # Rows are dealt out by key first: hardly any are equal, so a task that groups what it scans holds all of it.
        per_key = (_row_copies(tables[t].repartition(*KEY)).groupBy(*KEY)
                   .agg(F.sum("copies").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))
        parts.append(per_key.where("rows > 1").withColumn("table_name", F.lit(t)))
    return _union(parts).select("table_name", *KEY, "rows", "distinct_rows")


def dedupe_snapshots(tables) -> DataFrame:
    """One row per distinct whole row with its copy count and a conflict flag.

    Each table is hash-partitioned once on its snapshot key; the row
    grouping and the per-key window both reuse that partitioning.
    """
    parts = []
    for t in TABLES:
        df = tables[t].repartition(*KEY)
        other = [c for c in df.columns if c not in KEY]
        rows = _row_copies(df)
        w = Window.partitionBy(*KEY)
        flagged = rows.withColumn("conflict", F.count(F.lit(1)).over(w) > 1)
        fields = F.map_from_arrays(F.array(*[F.lit(c) for c in other]),
                                   F.array(*[F.col(c) for c in other]))
        parts.append(flagged.select(F.lit(t).alias("table_name"), *KEY, fields.alias("fields"),
                                    F.col("copies").cast("bigint").alias("copies"), "conflict"))
    return _union(parts)


def feed_cells(tables, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """Every metric cell of the three feeds, long, repeats included."""
    parts = []
    for feed in FEEDS:
        p = project_feed(tables[feed], feed, catalog)
        cells = F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("raw"))
                          for m in catalog.for_feed(feed)])
        parts.append(p.select(*KEY, F.inline(cells)))
    return _union(parts)


def metric_parse_failures(tables, catalog: Catalog = EQUITY_CATALOG) -> DataFrame:
    """Present, non-blank metric texts that are not numbers, counted per metric and text."""
    cells = feed_cells(tables, catalog)
    pct = F.col("metric").isin(catalog.percent_names)
    bad = cells.where(F.col("raw").isNotNull() & (N.trim_ws(F.col("raw")) != "")
                      & N.metric_value(F.col("raw"), pct).isNull())
    return bad.groupBy("metric", "raw").agg(F.count(F.lit(1)).alias("cells"))


def near_miss_codes(tables) -> DataFrame:
    """Feed codes that match a spine code only after trimming and upper-casing."""
    listed = tables[SPINE].select(CODE).distinct()
    listed_norm = listed.select(F.col(CODE).alias("listed_code"),
                                F.upper(N.trim_ws(F.col(CODE))).alias("_norm"))
    parts = []
    for feed in FEEDS:
        codes = tables[feed].groupBy(CODE).agg(F.count(F.lit(1)).alias("rows"))
        unmatched = codes.join(listed, CODE, "left_anti")
        matched = unmatched.withColumn("_norm", F.upper(N.trim_ws(F.col(CODE)))).join(listed_norm, "_norm")
        parts.append(matched.select(F.lit(feed).alias("feed"), CODE, "listed_code", "rows"))
    return _union(parts)


def snapshot_gaps(spine: DataFrame, dates) -> DataFrame:
    """Report dates strictly inside a code's first and last appearance on which it is absent."""
    dates = sorted(set(dates))
    if not dates:
        return spine.sparkSession.createDataFrame([], "code string, target_date string")
    all_dates = F.array(*[F.lit(d) for d in dates])
    per_code = (spine.where(F.col(DATE).isin(dates)).groupBy(CODE)
                .agg(F.collect_set(DATE).alias("seen"), F.min(DATE).alias("first"),
                     F.max(DATE).alias("last")))
    inside = F.filter(all_dates, lambda d: (d > F.col("first")) & (d < F.col("last")))
    return per_code.select(CODE, F.explode(F.array_except(inside, F.col("seen"))).alias(DATE))


def split_securities(panel: DataFrame) -> DataFrame:
    """Codes whose rows fall into more than one (name, sector) identity."""
    ids = panel.select(CODE, "name", "sector").distinct()
    return (ids.groupBy(CODE).agg(
        F.count(F.lit(1)).cast("int").alias("identities"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("sector")).alias("sectors"))
        .where("identities > 1"))


def value_changes(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Differing values of ``column`` between a code's consecutive distinct dates.

    Distinct (code, date, value) rows are hash-partitioned by code once;
    the window that finds each date's predecessor and the join that pairs
    old and new values reuse it.
    """
    vals = df.select(CODE, DATE, column).distinct()
    dates = vals.select(CODE, DATE).distinct()
    prev = dates.withColumn("prev_date", F.lag(DATE).over(Window.partitionBy(CODE).orderBy(DATE)))
    newer = (vals.join(prev.where(F.col("prev_date").isNotNull()), [CODE, DATE])
             .select(CODE, "prev_date", DATE, F.col(column).alias(new)))
    older = vals.select(CODE, F.col(DATE).alias("prev_date"), F.col(column).alias(old))
    pairs = newer.join(older, [CODE, "prev_date"])
    return (pairs.where(~F.col(old).eqNullSafe(F.col(new)))
            .select(CODE, "prev_date", DATE, old, new).distinct())
