"""Repairing the structure of conversations: an optional system turn, then user and assistant by turns.

A conversation's roles are aligned with the well-formed sequence of every
feasible length by edit distance. A known repair bounds the cost, and with it how
far a useful alignment can stray from the diagonal. Among the cheapest repairs
of all lengths the one whose list of edits comes first in ASCII order is taken.

Edits are K (keep a turn, cost 0), R (give it the other role, 2), D (delete it,
3) and I (insert an empty turn, 2). Blank and repeated turns must be deleted;
keeping a truncated one costs 1 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEPT, REROLED, DELETED, INSERTED = 0, 2, 3, 2
FAR = 1 << 40
VISIBLE = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _align(roles: str, faults: str) -> tuple[list[np.ndarray], int]:
    """Cost of turning ``roles[i:]`` into the last r turns of ``...user, assistant``, for every i and r within the band.

    Row i holds the costs for r from ``len(roles) - i - width`` on.
    """
    n = len(roles)
    # A repair that always works: delete what must go, give the others their roles in turn, complete the last pair.
    kept = [i for i in range(n) if faults[i] != "x"]
    known = DELETED * (n - len(kept)) + sum(
        REROLED * (roles[i] != "ua"[k % 2]) + (faults[i] == "t") for k, i in enumerate(kept)) + INSERTED * (len(kept) % 2)
    width = known // INSERTED + 2
    steps = np.arange(2 * width + 1)
    lengths = steps - width
    costs = np.where(lengths >= 0, INSERTED * lengths, FAR)
    table = [costs]
    for i in range(n - 1, -1, -1):
        lengths = steps + (n - i - width)
        # One turn more shifts the band by one: the same place now stands for one turn more on both sides.
        best = np.append(costs[1:], FAR) + DELETED
        if faults[i] != "x":
            fits = (lengths % 2 == 0) if roles[i] == "u" else (lengths % 2 == 1) if roles[i] == "a" else np.zeros(len(steps), bool)
            best = np.minimum(best, costs + np.where(fits, KEPT, REROLED) + (faults[i] == "t"))
        best[lengths < 0] = FAR
        costs = np.minimum(np.minimum.accumulate(best - INSERTED * steps) + INSERTED * steps, FAR)
        table.append(costs)
    return table[::-1], width


def _backtrace(roles: str, faults: str, table: list[np.ndarray], width: int, i: int, r: int) -> str:
    """The first in ASCII order of the cheapest lists of edits that turn ``roles[i:]`` into r turns."""
    n, edits = len(roles), []

    def cost(i: int, r: int) -> int:
        place = r - (n - i - width)
        return int(table[i][place]) if r >= 0 and 0 <= place < len(table[i]) else FAR

    while i < n or r:
        left = cost(i, r)
        if i < n and DELETED + cost(i + 1, r) == left:
            edits.append("D")
            i += 1
        elif r and INSERTED + cost(i, r - 1) == left:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if roles[i] == "au"[r % 2 == 0] else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


@lru_cache(1 << 16)
def repair(roles: str, faults: str) -> tuple[int, str]:
    """Least cost, and the edits in order, for turns with these role initials.

    ``faults`` has one sign per turn: ``x`` for one that must be deleted, ``t`` for a truncated one, else ``.``.
    """
    table, width = _align(roles, faults)
    n, options = len(roles), []

    def targets(i: int, before: int, least: int) -> None:
        """Every even length of the sequence after turn i, at the cost spent so far."""
        first = n - i - width
        for r in range(max(least, first + first % 2), first + len(table[i]), 2):
            if table[i][r - first] < FAR:
                options.append((before + int(table[i][r - first]), i, r))

    targets(0, 0, 0)
    for i, role in enumerate(roles):
        # All before a leading system turn has to be deleted.
        if role == "s" and faults[i] != "x":
            targets(i + 1, DELETED * i + (faults[i] == "t"), 2)
    least = min(o[0] for o in options)
    audits = [("D" * (i - 1) + "K" if i else "") + _backtrace(roles, faults, table, width, i, r)
              for cost, i, r in options if cost == least]
    return least, min(audits)


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits in ``audit``; ``turns`` are read one by one."""
    place = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            place = 0 if role[:1] == "s" else 1 if role[:1] == "u" else 2
        else:
            role = "assistant" if place == 1 else "user"
            place = 2 if place == 1 else 1
        yield role, text


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit, cost and digest of each conversation; its summary row comes first, then its turns in order.

    Turns are hashed as they arrive, so a long conversation is never held in memory.
    """
    def turns():
        nonlocal row
        while (row := next(rows, None)) is not None and row["place"]:
            yield row["role"], row["text"]

    def results():
        nonlocal row
        while row is not None:
            summary = row
            cost, audit = repair(summary["roles"], summary["faults"])
            digest, coming = hashlib.sha256(), turns()
            for i, (role, text) in enumerate(repaired_turns(audit, coming)):
                digest.update((("\n" if i else "") + f"{role}:{text}").encode())
            for _ in coming:  # Turns deleted at the end
                pass
            yield {**summary, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}

    def read():
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            yield from batch.to_pylist()

    id_type, rows = None, read()
    row, found = next(rows, None), []
    for result in results():
        found.append(result)
        if len(found) == 1000:
            yield _batch(found, id_type)
            found = []
    if found:
        yield _batch(found, id_type)


def _batch(found: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    columns = [c.split()[0] for c in SUMMARY.split(", ")]
    numbers = columns[:6]
    return pa.RecordBatch.from_arrays(
        [pa.array([r["conv_id"] for r in found], id_type)]
        + [pa.array([r[c] for r in found], pa.int64() if c in numbers else pa.string()) for c in columns], ["conv_id", *columns])


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired conversation.

    ``turns`` has conv_id, turn, role and text. Turns are taken by turn (NULL first), then role and text. A NULL
    role or text counts as one space. Each turn's first fault counts: ``blank``, ``duplicate`` (an earlier turn has the same
    role and text) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles can't follow each other. ``repaired_sha256`` is taken of the lines ``role:text``.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.repartition("conv_id").withColumn("place", F.row_number().over(in_order))
    initial = F.substring("role", 1, 1)
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(repeated, "duplicate")
             .when(~F.col("text").rlike(ENDED), "truncated"))
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    marked = rows.withColumn("fault", fault).withColumn(
        "illegal", before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    signs = F.array_sort(F.collect_list(F.struct("place", role.alias("role"), sign.alias("sign"))))
    summaries = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), signs.alias("signs"))
    summaries = summaries.select(
        "*", F.lit(0).alias("place"), F.array_join("signs.role", "").alias("roles"), F.array_join("signs.sign", "").alias("faults"))
    everything = summaries.drop("signs").unionByName(
        marked.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return everything.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _digests, f"conv_id {id_type}, {SUMMARY}")


def with_empty(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """``repaired`` with a row for every id in ``conversations``; those without turns have nothing to repair."""
    ids = conversations.select(F.col("conv_id").alias("__id")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(repaired, F.col("__id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("__id").alias("conv_id"), *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in repaired.columns[1:]])
