"""Conversation repair against a search over all edits, and whole conversations against plain Python. The turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from weekdelta.llm import conversations


def cheapest(roles, faults):
    """Uniform-cost search over edits; a state is the turn reached and the last role written."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(roles) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        if len(audit) < 3 * len(roles) + 3:
            heapq.heappush(queue, (cost + 2, audit + "I", i, wanted))
        if i < len(roles):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
            if faults[i] != "x":
                more = cost + (faults[i] == "t")
                if roles[i] == wanted:
                    heapq.heappush(queue, (more, audit + "K", i + 1, wanted))
                else:
                    heapq.heappush(queue, (more + 2, audit + "R", i + 1, wanted))
                if roles[i] == "s" and last == "":
                    heapq.heappush(queue, (more, audit + "K", i + 1, "s"))


def test_cheapest_repair():
    random.seed(5)
    cases = [("", ""), ("s", "."), ("s", "t"), ("uuuuuuuu", "." * 8), ("sssss", "." * 5), ("aaaa", "xxxx")]
    for _ in range(1500):
        n = random.randint(1, 9)
        cases.append(("".join(random.choices("uas-", (5, 5, 2, 1), k=n)), "".join(random.choices(".xt", (6, 2, 2), k=n))))
    for roles, faults in cases:
        assert conversations.repair(roles, faults) == cheapest(roles, faults), (roles, faults)


def test_long_conversation_is_repaired():
    roles = "s" + "ua" * 1000
    assert conversations.repair(roles, "." * len(roles)) == (0, "K" * len(roles))


def test_whole_conversations(spark):
    texts = ["Hi.", "What?", " ", "", None, "no end", "end. \n", "é!"]
    random.seed(6)
    rows = [(random.choice([None, 1, 2, 3, 4]), random.choice([None, 0, 1, 2, 3, 4, 9]),
             random.choice(["user", "assistant", "system", None, ""]), random.choice(texts), 1) for _ in range(60)]
    rows += [(7, i, "user" if i % 2 else "assistant", f"t{i}.", 1) for i in range(200)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    found = {r.conv_id: r for r in conversations.with_empty(
        conversations.repairs(frame), frame.select("conv_id").union(spark.range(99, 100))).collect()}
    assert found.keys() == {r[0] for r in rows} | {99}
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0, " " if role is None else role, " " if x is None else x)
                        for c, t, role, x, _ in rows if c == conv))
        seen, faults = set(), []
        for _, _, role, text in turns:
            visible = text.strip("\t\n\v\f\r ")
            faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                          else "truncated" if visible[-1] not in ".!?" else None)
            seen.add((role, text))
        numbers = {t for known, t, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for _, _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest([i if i and i in "sua" else "-" for i in initials],
                               [{"truncated": "t", None: "."}.get(f, "x") for f in faults])
        left, repaired = iter(turns), []
        for edit in audit:
            _, _, role, text = (0, 0, "", "") if edit == "I" else next(left)
            if edit != "D":
                after_user = repaired and repaired[-1].startswith("u")
                repaired.append((role if edit == "K" else "assistant" if after_user else "user") + ":" + text)
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in repaired))
        assert tuple(found[conv])[1:] == (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
                                          illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_no_turns(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.with_empty(conversations.repairs(frame), frame).count() == 0
