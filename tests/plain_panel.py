"""The panel, the report and its marks in plain Python, used to check the Spark jobs."""

from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq

import brute
from weekdelta.catalog import EQUITY_CATALOG, FEEDS

METRICS = EQUITY_CATALOG.metrics
IS_PERCENT = {m.name: m.percent for m in METRICS}


def read(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def panel(root, first="", last="99999999"):
    """(date, code, name, sector, {metric: text}) for every spine row and choice of feed rows."""
    feeds = {}
    for feed in FEEDS:
        feeds[feed] = defaultdict(list)
        for row in read(root, feed):
            feeds[feed][row["target_date"], row["code"]].append(row)
    out = []
    for row in read(root, "listings"):
        if first <= row["target_date"] <= last:
            key = row["target_date"], row["code"]
            for chosen in product(*(feeds[f].get(key, [{}]) for f in FEEDS)):
                of_feed = dict(zip(FEEDS, chosen))
                out.append((*key, row["name"], of_feed["valuations"].get("sector"),
                            {m.name: of_feed[m.feed].get(m.column) for m in METRICS}))
    return out


def report(rows):
    """Identity and {date: {metric: text}} of every report row; each picks one panel row from every date."""
    dates = sorted({r[0] for r in rows})
    held = defaultdict(lambda: defaultdict(list))
    for date, code, name, sector, cells in rows:
        held[code, name, sector][date].append(cells)
    blank = dict.fromkeys(IS_PERCENT)
    return dates, [(key, dict(zip(dates, chosen))) for key, by_date in held.items()
                   for chosen in product(*(by_date.get(d, [blank]) for d in dates))]


def marks(rows):
    """(identity, metric, date, value, previous value, direction) of all cells that have a previous date."""
    dates, found = report(rows)
    for key, by_date in found:
        for old, new in zip(dates, dates[1:]):
            for metric, percent in IS_PERCENT.items():
                before, now = (brute.metric_value(by_date[d][metric], percent) for d in (old, new))
                known = before is not None and now is not None
                yield key, metric, new, now, before, ("up" if now > before else "down" if now < before else None) if known else None


def counted(pairs):
    """Rises and falls per key, zeros kept."""
    ups, keys, downs = Counter(), set(), Counter()
    for key, direction in pairs:
        keys.add(key)
        ups[key] += direction == "up"
        downs[key] += direction == "down"
    return {(*key, ups[key], downs[key]) for key in keys}
