"""Date-range specs: ``YYYYMMDD``, ``YYYYMMDD-MMDD`` or ``YYYYMMDD-YYYYMMDD``.

A four-digit end borrows the start's year, so ``20251220-0110`` ends on
20250110 and selects nothing. Every part must be ASCII digits forming a
real calendar date; anything else raises ``ValueError`` before any data
is read.
"""

from __future__ import annotations

import datetime as _dt
import re

_SPEC = re.compile(r"([0-9]{8})(?:-([0-9]{4}|[0-9]{8}))?")


def _check_day(text: str, spec: str) -> str:
    try:
        _dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        raise ValueError(f"not a calendar date in range spec {spec!r}: {text}") from None
    return text


def resolve_spec(spec: str) -> tuple[str, str]:
    """Return the inclusive ``(start, end)`` bounds of a range spec as yyyyMMdd text."""
    if not isinstance(spec, str):
        raise ValueError(f"range spec must be text, got {type(spec).__name__}")
    m = _SPEC.fullmatch(spec)
    if m is None:
        raise ValueError(f"malformed range spec {spec!r}")
    start, end = m.group(1), m.group(2)
    if end is None:
        end = start
    elif len(end) == 4:
        end = start[:4] + end
    return _check_day(start, spec), _check_day(end, spec)


def is_real_date(text) -> bool:
    """True when ``text`` is eight ASCII digits naming a real day."""
    if not isinstance(text, str) or re.fullmatch(r"[0-9]{8}", text) is None:
        return False
    try:
        _dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return False
    return True
