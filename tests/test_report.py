"""The comparison report, its signals and its publication on a small hand-worked panel.

The rows are made up for the test: three weeks of a few invented securities,
with a rename, a missing sector, a gap, a feed-only row and a bad percent.
"""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weekdelta.catalog import EQUITY_CATALOG, TABLE_COLUMNS
from weekdelta.operators import compare as C
from weekdelta.operators import dates as D
from weekdelta.operators import merge as M
from weekdelta.operators import reshape as R
from weekdelta.plans import reports
from weekdelta.plans.reports import build_report
from weekdelta.sources import report_io as IO

SPEC = "20250714-0728"


def _table(spark, name, rows):
    cols = TABLE_COLUMNS[name]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


@pytest.fixture(scope="module")
def tables(spark):
    L = lambda d, c, n, u: {"target_date": d, "code": c, "name": n, "url_val": u}
    V = lambda d, c, s, p, y: {"target_date": d, "code": c, "sector": s, "price": p, "yield_rate": y}
    listings = [L("20250707", "1001", "Alpha", "a0"), L("20250714", "1001", "Alpha", "a1"),
                L("20250721", "1001", "Alpha", "a2"), L("20250728", "1001", "Alpha", None),
                L("20250714", "1002", "Beta", "b1"), L("20250728", "1002", "Beta", "b3"),
                L("20250714", "1003", "Gamma", "g1"), L("20250721", "1003", "Gamma HD", "g2"),
                L("20250721", "130A", "Delta", "d2"), L("20250728", "130A", "Delta", "d3")]
    valuations = [V("20250707", "1001", "Tech", "90", "2.0%"), V("20250714", "1001", "Tech", "100", "2.5%"),
                  V("20250721", "1001", "Tech", "110", "2.5%"), V("20250728", "1001", "Tech", "105", "--%"),
                  V("20250714", "1002", "Bank", "9", "3.0%"), V("20250721", "1002", "Bank", "50", "3.5%"),
                  V("20250728", "1002", "Bank", "10", "3.1%"), V("20250714", "1003", "Food", "200", "1.0%"),
                  V("20250721", "1003", "Food", "210", "1.1%"), V("20250728", "130A", "Retail", "500", "0%")]
    fin = [{"target_date": d, "code": c, "roe": r} for d, c, r in
           [("20250714", "1001", "9.5%"), ("20250721", "1001", "10.5%"), ("20250728", "1001", "10.5%"),
            ("20250721", "130A", "-1.0%"), ("20250728", "130A", "2.0%")]]
    scores = [{"target_date": d, "code": "1001", "rating": r}
              for d, r in [("20250714", "3"), ("20250721", "4"), ("20250728", "5")]]
    return {"listings": _table(spark, "listings", listings),
            "valuations": _table(spark, "valuations", valuations),
            "fin_ratios": _table(spark, "fin_ratios", fin),
            "scorecards": _table(spark, "scorecards", scores)}


@pytest.fixture(scope="module")
def report(tables):
    dates = D.collect_dates(tables["listings"], SPEC)
    return build_report(tables, dates), dates


def test_panel_rows(tables):
    assert M.merged_panel(tables, SPEC).count() == 9


def test_report_rows_and_order(report):
    df, dates = report
    assert dates == ["20250714", "20250721", "20250728"]
    rows = df.collect()
    assert [(r.code, r.name, r.sector) for r in rows] == [
        ("1001", "Alpha", "Tech"), ("1002", "Beta", "Bank"), ("1003", "Gamma", "Food"),
        ("1003", "Gamma HD", "Food"), ("130A", "Delta", "Retail"), ("130A", "Delta", None)]
    assert {r.report_dates for r in rows} == {"20250728,20250721,20250714"}
    prices = [(r.cells["株価_20250728"], r.cells["株価_20250721"], r.cells["株価_20250714"]) for r in rows]
    assert prices == [("105", "110", "100"), ("10", None, "9"), (None, None, "200"),
                      (None, "210", None), ("500", None, None), (None, None, None)]
    assert [r.url_val for r in rows] == [None, "b3", "g2", "g2", "d3", "d3"]
    assert all(len(r.cells) == 81 for r in rows)
    assert len(R.wide_columns(dates)) == 88


def test_signals(report):
    df, _ = report
    marks = {(r.code, r.metric, r.target_date, r.direction)
             for r in C.change_signals(df).where("direction is not null").collect()}
    assert marks == {("1001", "price", "20250721", "up"), ("1001", "price", "20250728", "down"),
                     ("1001", "roe_s", "20250721", "up"), ("1001", "rating", "20250721", "up"),
                     ("1001", "rating", "20250728", "up")}


def test_signals_by_code(tables):
    dates = D.collect_dates(tables["listings"], SPEC)
    df = build_report(tables, dates, by_code=True)
    assert df.count() == 4
    marks = {(r.code, r.metric, r.target_date) for r in
             C.change_signals(df).where("direction is not null").collect()}
    assert {("1003", "price", "20250721"), ("1003", "yield_rate", "20250721"),
            ("130A", "roe_s", "20250728")} <= marks
    assert len(marks) == 8


def test_wider_range_adds_marks(tables):
    dates = D.collect_dates(tables["listings"], "20250707-0728")
    df = build_report(tables, dates)
    assert df.count() == 6 and len(R.wide_columns(dates)) == 115
    marks = {(r.code, r.metric, r.target_date) for r in
             C.change_signals(df).where("direction is not null").collect()}
    assert ("1001", "price", "20250714") in marks and ("1001", "yield_rate", "20250714") in marks


def test_repeated_rows_multiply(spark, tables):
    extra = _table(spark, "valuations", [{"target_date": "20250728", "code": "1001", "sector": "Tech",
                                          "price": "106"}])
    t = dict(tables, valuations=tables["valuations"].unionByName(extra))
    assert M.merged_panel(t, SPEC).count() == 10
    dates = D.collect_dates(t["listings"], SPEC)
    rows = build_report(t, dates).where("code = '1001'").collect()
    assert sorted(r.cells["株価_20250728"] for r in rows) == ["105", "106"]


def test_unpivot_undoes_pivot(report):
    df, dates = report
    long = R.unpivot_report(df).where("raw is not null")
    assert long.count() > 0
    assert long.select("metric").distinct().count() <= 27


def test_highlight_agrees_with_signals(report):
    df, _ = report
    hl = C.highlight_report(df)
    again = C.highlight_report(hl)
    colors = {(r.code, r.name, r.sector, k): v for r in hl.collect() for k, v in r.colors.items()}
    assert colors == {(r.code, r.name, r.sector, k): v for r in again.collect() for k, v in r.colors.items()}
    assert colors[("1001", "Alpha", "Tech", "株価_20250721_color")] == "#f4cccc"
    assert colors[("1001", "Alpha", "Tech", "株価_20250728_color")] == "#cfe2f3"
    assert not any(k.endswith("20250714_color") for (_, _, _, k) in colors)


def test_publish_read_annotate(spark, report, scratch):
    df, dates = report
    path = scratch + "/report"
    assert IO.publish_report_text(spark, df, path, dates)
    with open(next(p for p in __import__("glob").glob(IO.committed_version(spark, path) + "/*.csv")),
              encoding="utf-8") as fh:
        assert fh.readline().startswith("日付,コード,企業名,セクター,株価_20250728,予想PER_20250728")
    back = IO.read_report(spark, path)
    assert back.count() == 6
    cells = C.annotate_cells(back)
    assert cells.count() == 6 * 27 * 3
    one = {(r.metric, r.target_date): r for r in cells.where("code = '1001'").collect()}
    assert one[("yield_rate", "20250714")].value == Decimal("0.025")
    assert one[("yield_rate", "20250728")].value is None
    assert one[("yield_rate", "20250728")].display == "--%"
    assert one[("price", "20250728")].direction == "down"
    marks = Counter(r.direction for r in cells.collect() if r.direction)
    assert marks == Counter({"up": 4, "down": 1})


def test_empty_range_keeps_previous_output(spark, tables, report, scratch):
    df, dates = report
    path = scratch + "/kept"
    first = IO.write_report(spark, df, path, dates)
    assert first
    none = D.collect_dates(tables["listings"], "20250801")
    assert none == []
    assert IO.write_report(spark, build_report(tables, none), path, none) is None
    assert IO.committed_version(spark, path) == first
    empty_rows = df.where(F.lit(False))
    assert IO.write_report(spark, empty_rows, path, dates) is None
    assert IO.committed_version(spark, path) == first


def test_missing_report_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        IO.read_report(spark, scratch + "/absent")


@pytest.mark.parametrize("spec", ["2025-07-28", "20250230", "20250701-31", " 20250701", ""])
def test_malformed_specs_fail(tables, spec):
    with pytest.raises(ValueError):
        D.filter_date_range(tables["listings"], spec)


def test_reversed_range_is_empty(tables):
    assert D.collect_dates(tables["listings"], "20251220-0110") == []


def test_colored_sheet_has_each_color_beside_its_cell(spark, sf001, scratch):
    out = scratch + "/sheet"
    rows = [reports.publish_colored_sheet(spark, sf001, out=out).collect() for _ in range(2)][1]
    headers = rows[0].headers
    assert len(headers) == 7 + 27 * 4 + 27 * 3 and all(r.headers == headers for r in rows)
    cells = C.annotate_cells(build_report(*_newest(spark, sf001, 4))).collect()
    labels = {m.name: m.label for m in EQUITY_CATALOG.metrics}
    want = Counter()
    for c in cells:
        key = f"{labels[c.metric]}_{c.target_date}"
        place = headers.index(key)
        colored = headers[place + 1] == f"{key}_color"
        want[c.code, c.name or "", c.sector or "", place, c.display or "", (c.color or "") if colored else None] += 1
    found = Counter()
    for r in rows:
        for place, key in enumerate(headers[4:-3], 4):
            if not key.endswith("_color"):
                colored = headers[place + 1] == f"{key}_color"
                found[(*r["values"][1:4], place, r["values"][place], r["values"][place + 1] if colored else None)] += 1
    assert found == want
    assert [r["values"][1] for r in rows] == sorted(r["values"][1] for r in rows)


def _newest(spark, root, n):
    tables = reports.load(spark, root)
    return tables, D.newest_dates(tables["listings"], n)


def test_rows_are_sorted_before_their_cells_are_laid_out(spark, sf001):
    """Blank dates and cell keys would make up most of what sorting moves."""
    report = reports.full_history_report(spark, sf001)
    above, _, below = report._jdf.queryExecution().optimizedPlan().toString().partition("Sort [")
    assert "map_zip_with" in above and "map_zip_with" not in below
