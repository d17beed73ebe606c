"""URL verdicts: rules first, and for all other URLs two character models learned from those that rules decide.

One smoothed Markov model describes accepted URLs, one rejected URLs. How
many characters of context they use varies: the longest context that training saw decides.
The small alphabet bounds the number of contexts, so none has to be left out. The models
are laid out as one automaton, whose state is the longest known context and whose steps
carry the difference of the two log-likelihoods. The mean step of a URL is
compared with a threshold that nearly all accepted URLs pass.

All work is done by built-in DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.session import cut_lineage

#: Letters, any digit, three marks, any other character, and the place before the first one.
ALPHABET = string.ascii_lowercase + "0./-_^"
#: Most characters of context. There are at most 33,825 contexts of up to three characters, about 30 MB of steps.
DEPTH = 3
PRIOR = 4.0


def host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    name = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of the ``host/path`` rules that covers a URL: its host or a parent domain, and its path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, rule).otherwise(found)
    return found


def symbols(host: Column, path: Column) -> Column:
    """The URL's host and path in :data:`ALPHABET`."""
    text = F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0")
    return F.regexp_replace(text, r"[^a-z0./\-]", "_")


def _contexts(urls: DataFrame) -> DataFrame:
    """How often each character (``next``) follows each context in accepted and in rejected URLs."""
    text = F.concat(F.lit("^"), "symbols")
    places = urls.select(text.alias("text"), F.col("accepted").cast("int").alias("yes"),
                         F.explode(F.sequence(F.lit(2), F.length(text))).alias("at")).where("at <= length(text)")
    places = places.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(DEPTH), F.col("at") - 1))).alias("size"))
    return places.groupBy(F.expr("substring(text, at - size, size)").alias("context"),
                          F.expr("substring(text, at, 1)").alias("next")).agg(
        F.sum("yes").alias("accepted"), F.sum(1 - F.col("yes")).alias("rejected"))


def train(urls: DataFrame) -> DataFrame:
    """One row with the automaton's ``steps``: state and log-ratio after each state and character.

    ``urls`` has ``symbols`` and the boolean ``accepted``. Without any URLs every step has ratio 0.
    """
    counts = cut_lineage(_contexts(urls))
    totals = counts.groupBy("context").agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected"))
    root = counts.sparkSession.range(1).select(
        F.lit("").alias("context"), F.lit(0).cast("long").alias("all_accepted"), F.lit(0).cast("long").alias("all_rejected"))
    kept = totals.union(root).groupBy("context").agg(F.sum("all_accepted").alias("all_accepted"), F.sum("all_rejected").alias("all_rejected"))
    letters = F.explode(F.array(*map(F.lit, ALPHABET))).alias("next")
    cells = cut_lineage(kept.select("*", letters).join(counts, ["context", "next"], "left").na.fill(0))

    # Each context's estimate starts from that of the context without its first character.
    level = cells.where("context = ''").select("context", "next", *(
        ((F.col(c) + PRIOR / len(ALPHABET)) / (F.col("all_" + c) + PRIOR)).alias(c) for c in ("accepted", "rejected")))
    levels = level
    for size in range(1, DEPTH + 1):
        shorter = level.select(F.col("context").alias("shorter"), "next",
                               F.col("accepted").alias("p_accepted"), F.col("rejected").alias("p_rejected"))
        level = cells.where(F.length("context") == size).withColumn("shorter", F.expr("substring(context, 2)")).join(
            shorter, ["shorter", "next"]).select("context", "next", *(
                ((F.col(c) + PRIOR * F.col("p_" + c)) / (F.col("all_" + c) + PRIOR)).alias(c)
                for c in ("accepted", "rejected")))
        levels = levels.union(level)

    states = kept.agg(F.array_sort(F.collect_list("context")).alias("all")).select(
        F.posexplode("all").alias("state", "known"))
    seen = F.concat("context", "next")
    endings = levels.select("context", "next", F.log(F.col("accepted") / F.col("rejected")).alias("ratio"), F.explode(
        F.transform(F.sequence(F.lit(0), F.length(seen)), lambda n: F.right(seen, n))).alias("known"))
    steps = endings.join(states, "known").groupBy("context", "next").agg(
        F.max_by("state", F.length("known")).alias("state"), F.first("ratio").alias("ratio"))
    origin = states.select(F.col("known").alias("context"), F.col("state").alias("from"))
    place = F.col("from") * len(ALPHABET) + F.instr(F.lit(ALPHABET), F.col("next")) - 1
    ordered = steps.join(origin, "context").agg(F.array_sort(F.collect_list(F.struct(
        place.alias("place"), "state", "ratio"))).alias("steps"))
    return cut_lineage(ordered)


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with ``score``: the mean log-ratio of its ``symbols``, positive if they look accepted; 0 if empty."""
    size = len(ALPHABET)
    # State 0 is the empty context; the first step reads the mark before the URL.
    walk = F.aggregate(
        F.split(F.concat(F.lit("^"), "symbols"), ""),
        F.struct(F.lit(0).alias("state"), F.lit(0.0).alias("sum")),
        lambda done, letter: _step(done, F.get("steps", done["state"] * size + F.instr(F.lit(ALPHABET), letter) - 1), letter))
    length = F.greatest(F.length("symbols"), F.lit(1))
    return urls.withColumn("steps", model.scalar()).withColumn("score", walk["sum"] / length).drop("steps")


def _step(done: Column, step: Column, letter: Column) -> Column:
    return F.struct(step["state"].alias("state"),
                    (done["sum"] + F.when(letter == "^", 0.0).otherwise(step["ratio"])).alias("sum"))


def verdicts(pages: DataFrame, rules: dict[str, str], blocked_share: float = 0.01) -> DataFrame:
    """``page_id``, host, path, deciding rule, verdict (allow or block) and score, one row per row of ``pages``.

    ``rules`` maps ``host/path`` to its verdict. A quarter of the URLs under a rule sets the threshold,
    which ``blocked_share`` of the accepted ones fall below; the others train the models. NULL URLs have an empty host
    and path, and score 0.
    """
    named = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    named = named.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path"))).withColumn(
        "symbols", symbols(F.col("host"), F.col("path")))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    ruled = named.where("rule is not null").select("symbols", (by_rule == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("symbols"), F.lit(4)) == 0
    model = train(ruled.where(~held_out))
    threshold = score(ruled.where(held_out & F.col("accepted")), model).agg(
        F.percentile_approx("score", blocked_share, 10_000)).first()[0] or 0.0
    learned = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return score(named, model).select("page_id", "host", "path", "rule",
                                      F.coalesce(by_rule, learned).alias("verdict"), "score")
