"""Jobs over the stored tables against plain Python over the same files."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

import brute
import plain_panel as P
from weekdelta.catalog import EQUITY_CATALOG, TABLE_COLUMNS
from weekdelta.plans import checks, reports
from weekdelta.sources import report_io as IO

FIRST, LAST = "20251001", "20251231"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(root):
    return P.panel(root, FIRST, LAST)


def rows_of(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect())


def wide(found, key=lambda metric: metric.name, text=lambda v: v):
    """Report rows as the jobs return them: identity and sorted cells."""
    return Counter((*map(text, identity), tuple(sorted(
        (f"{key(m)}_{d}", text(cells[m.name])) for d, cells in by_date.items() for m in P.METRICS)))
        for identity, by_date in found)


def test_wide_reports(spark, root, rows):
    _, found = P.report(rows)
    assert rows_of(reports.pivot_snapshots(spark, root)) == wide(found)
    assert rows_of(reports.align_snapshots(spark, root)) == wide(found)
    assert rows_of(reports.label_columns(spark, root)) == wide(found, lambda m: m.label)
    texts = reports.stringify_cells(spark, root).select("code", "name", "sector", "cells")
    assert rows_of(texts) == wide(found, lambda m: m.label, lambda v: v or "")


def test_unpivoted_report(spark, root, rows):
    want = Counter((*key, metric, date, text) for key, by_date in P.report(rows)[1]
                   for date, cells in by_date.items() for metric, text in cells.items())
    assert rows_of(reports.unpivot_report(spark, root).select(
        "code", "name", "sector", "metric", "target_date", "raw")) == want


def test_counts_of_marks(spark, root, rows):
    marks = list(P.marks(rows))
    newest = max(r[0] for r in rows)
    as_set = lambda df: {tuple(r) for r in df.collect()}
    assert as_set(reports.signal_counts(spark, root)) == P.counted(((date, metric), way) for _, metric, date, _, _, way in marks)
    assert as_set(reports.signal_counts_by_sector(spark, root)) == P.counted(
        ((date, key[2]), way) for key, _, date, _, _, way in marks)
    assert as_set(reports.security_signal_summary(spark, root)) == P.counted(
        (key, way) for key, _, date, _, _, way in marks if date == newest)


def test_difference_of_two_dates(spark, root, rows):
    held = sorted({r[0] for r in rows})
    two = [r for r in rows if r[0] in (held[0], held[-1])]
    want = Counter((*key, metric, before, now, way) for key, metric, _, now, before, way in P.marks(two) if way)
    assert rows_of(reports.snapshot_diff(spark, root, held[0], held[-1])) == want
    assert reports.snapshot_diff(spark, root, "19990101", held[-1]).count() == 0


def test_typed_panel_replaces_only_its_range(spark, root, rows, scratch):
    typed = lambda found: Counter((d, code, name, sector, *(brute.metric_value(cells[m], p) for m, p in P.IS_PERCENT.items()))
                                  for d, code, name, sector, cells in found)
    columns = ["target_date", "code", "name", "sector", *P.IS_PERCENT]
    older = P.panel(root, "20250901", "20250930")
    reports.typed_panel(spark, root, "20250901-0930", out=scratch)
    for _ in range(2):
        assert rows_of(reports.typed_panel(spark, root, "20251001-1231", out=scratch).select(*columns)) == typed(rows)
    assert rows_of(spark.read.schema("target_date string").parquet(scratch)) == Counter((r[0],) for r in older + rows)


def test_history_of_one_security(spark, root):
    rows = P.panel(root)
    code = max(r[1] for r in rows)
    want = Counter((d, name, sector, m, cells[m], brute.metric_value(cells[m], p))
                   for d, c, name, sector, cells in rows if c == code for m, p in P.IS_PERCENT.items())
    assert rows_of(reports.security_history(spark, root, code)) == want
    assert reports.security_history(spark, root, code + " ").count() == 0


def test_texts_that_are_no_numbers(spark, root):
    want = Counter()
    for feed in P.FEEDS:
        for row in P.read(root, feed):
            for m in EQUITY_CATALOG.for_feed(feed):
                text = row[m.column]
                if text is not None and text.strip(brute.WS) and brute.metric_value(text, m.percent) is None:
                    want[m.name, text] += 1
    assert {(r.metric, r.raw): r.cells for r in checks.metric_parse_failures(spark, root).collect()} == want


def test_deduplicated_tables(spark, root, scratch):
    want, conflicts = {}, 0
    for table, columns in TABLE_COLUMNS.items():
        copies = Counter(tuple(r[c] for c in columns) for r in P.read(root, table))
        variants = Counter(r[:2] for r in copies)
        want |= {(table, *r[:2], tuple(sorted(zip(columns[2:], r[2:])))): (n, variants[r[:2]] > 1) for r, n in copies.items()}
    found = checks.dedupe_snapshots(spark, root, out=scratch).collect()
    assert len(found) == len(want)
    assert {(r.table_name, r.target_date, r.code, tuple(sorted(r.fields.items()))): (r.copies, r.conflict) for r in found} == want
    for table in TABLE_COLUMNS:
        assert spark.read.parquet(IO.committed_version(spark, f"{scratch}/{table}")).count() == sum(k[0] == table for k in want)
    assert spark.read.parquet(IO.committed_version(spark, scratch + "/conflicts")).count() == sum(c for _, c in want.values())


@pytest.fixture(scope="module")
def deliveries(sf001):
    """{(file, landing time): {code: {column: text}}} of the weekly files' good lines."""
    lines = {(r["file_name"], r["landed_at"], r["line_no"]): r["line"] for r in P.read(sf001, "feed_lines")}
    out, header = defaultdict(dict), {}
    for (name, at, _), line in sorted(lines.items()):
        fields = brute.split_line(line.removesuffix("\r").removeprefix("\ufeff"))
        held = out[name, at]
        if fields[0] in ("code", "target_date"):
            header[name, at] = fields
        elif not line.startswith("#") and len(fields) == len(header.get((name, at), ())) and fields[0]:
            held[fields[0]] = dict(zip(header[name, at], fields))
    return {k: v for k, v in out.items() if "backfill" not in k[0]}


def naive(at):
    return at.astimezone(timezone.utc).replace(tzinfo=None) if at.tzinfo else at


def test_typed_panel_keeps_a_date_in_one_file(spark, root, scratch):
    for table, rows in reports.load(spark, root).items():
        rows.where("target_date >= '20251001'").repartition(8).write.parquet(f"{scratch}/in/{table}.parquet")
    reports.typed_panel(spark, f"{scratch}/in", out=f"{scratch}/out")
    files = spark.read.parquet(f"{scratch}/out").select("target_date", F.input_file_name()).distinct()
    assert files.count() == files.select("target_date").distinct().count() > 1
