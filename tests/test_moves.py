"""Unusual moves, the backtest and code successions against plain Python over the same values."""

import itertools
import math
from collections import Counter

import pytest

from weekdelta.catalog import EQUITY_CATALOG
from weekdelta.operators import successions


def test_codes_are_followed_from_the_best_match_down(spark):
    # Made-up names that resemble each other in many ways.
    dates = [f"202501{i:02d}" for i in range(1, 13)]
    names = ["ABCDEF", "ABCDE", "ABCD", "BCDEF", "XABCDEF", "AB", "A", None, "ABCDEFGH", "abcdef", "ABAB"]
    lives = [(f"o{i}", dates[0], n, dates[4 + i % 3], n) for i, n in enumerate(names)]
    lives += [(f"n{i}", dates[5 + i % 5], n, dates[-1], n) for i, n in enumerate(names)]
    pairs = lambda n: {n[i:i + 2] for i in range(len(n) - 1)} if n else set()
    options = []
    for (old, _, _, last, a), (new, first, b, _, _) in itertools.product(lives, lives):
        x, y = pairs(a and a.upper()), pairs(b and b.upper())
        if x | y and first in dates[dates.index(last) + 1:][:4] and len(x & y) / len(x | y) >= 0.5:
            options.append((-len(x & y) / len(x | y), first, old, new))
    expected, used = set(), set()
    for s, first, old, new in sorted(options):
        if ("old", old) not in used and ("new", new) not in used:
            used |= {("old", old), ("new", new)}
            expected.add((old, new, -s))
    frame = spark.createDataFrame(lives, "code string, first_date string, first_name string, last_date string, last_name string")
    found = successions.code_successions(frame, dates).collect()
    assert len(expected) > 4 and Counter((r.old_code, r.new_code, r.similarity) for r in found) == Counter(expected)
