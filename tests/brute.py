"""Plain-Python statements of the rules, used to check the Spark expressions and jobs."""

import csv
import re
from decimal import Context, Decimal

# Unicode White_Space characters.
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", re.ASCII)
_WIDE = Context(prec=200)


def fit(d):
    q = d.quantize(Decimal(1).scaleb(-12), context=_WIDE)
    if q != d or abs(q) >= Decimal(10) ** 26:
        return None
    return q


def percent_value(raw):
    if raw is None:
        return None
    t = raw.strip(WS)
    if not t.endswith("%"):
        return None
    m = NUMBER.match(t.replace("%", "", 1).lstrip(WS))
    if not m:
        return None
    return fit(Decimal(m.group(0)).scaleb(-2, context=_WIDE))


def metric_value(raw, percent):
    if raw is None:
        return None
    if percent:
        v = percent_value(raw)
        if v is not None:
            return v
    t = raw.strip(WS)
    if NUMBER.fullmatch(t):
        return fit(Decimal(t))
    return None


def display(value, raw):
    if value is None:
        return raw
    from decimal import ROUND_HALF_UP
    r = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=_WIDE)
    s = format(r, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


def split_line(line):
    return next(csv.reader([line])) if line else [""]
