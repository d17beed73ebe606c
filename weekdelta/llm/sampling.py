"""Folds and bounded training samples, chosen by hashes so that a rerun picks the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``folds``; a NULL id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def sample(rows: DataFrame, text: str, size: int, by: Column | None = None) -> DataFrame:
    """About ``size`` rows for each value of ``by``, all of them where there are fewer.

    Rows are picked by a hash of ``text``, so copies of a text are picked together and then kept once.
    """
    by = F.lit("") if by is None else by
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, size / n)]), by)
    place = F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(place < share).dropDuplicates([text])
