"""Learned operators: held-out accuracy, normalised probabilities and plain recomputation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weekdelta.llm import decontamination, katz, language, queries, resampling, url_filter
from weekdelta.llm.text_arrays import slices


def test_languages_of_held_out_documents(spark, corpus):
    rows = queries.languages(spark, corpus).join(queries.table(spark, corpus, "documents"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_documents_without_any_known_language_are_kept(spark):
    rows = [(1, "a clean text", None), (2, "7 8 9", None), (3, None, None), (4, "чистый текст", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == {1, 4}


def test_toxicity_of_held_out_documents(spark, larger_corpus):
    rows = queries.toxicity_scores(spark, larger_corpus).join(
        queries.table(spark, larger_corpus, "labels"), "doc_id").where("held_out").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(clean)


def plain_katz(training):
    """log10 probability of a word after another (None: at the start), from plain counts of all words and all pairs."""
    words, pairs = Counter(w for t in training for w in t), Counter(p for t in training for p in zip(t, t[1:]))
    frequency = lambda counts: dict(Counter(counts.values()))
    total, once = sum(words.values()), frequency(words).get(1, 0)

    def discounted(counts):
        factors = katz.discounts(frequency(counts))
        return {k: n * (factors[n - 1] if n <= len(factors) else 1) for k, n in counts.items()}

    word_mass, pair_mass, set_aside = discounted(words), discounted(pairs), (once + 1) / (total + 2)
    everything = sum(word_mass.values())
    alone = lambda w: word_mass[w] * (1 - set_aside) / everything if w in words else set_aside / (once + 1)
    after = {}
    for first, second in pairs:
        after.setdefault(first, []).append(second)
    weight, scale = {}, {}
    for first, seconds in after.items():
        kept = sum(pair_mass[first, s] for s in seconds) / words[first]
        scale[first] = 1 if kept < 1 - 1e-9 else 1 - 0.5 / words[first]
        weight[first] = (1 - kept * scale[first]) / (1 - sum(map(alone, seconds)))

    def probability(first, second):
        if (first, second) in pairs:
            return scale[first] * pair_mass[first, second] / words[first]
        return weight.get(first, 1) * alone(second)

    return words, once, probability


def test_scores_by_plain_counts_of_all_pairs(spark, corpus):
    """Pairs of rare words count as much as others, and every word's followers have probabilities that sum to one."""
    docs = queries.table(spark, corpus, "documents").limit(300).select("doc_id", "text").collect()
    docs = spark.createDataFrame(docs + [(10_000_001 + i, "onlypair always") for i in range(9)], "doc_id long, text string")
    # As in the operator, words end at ASCII spaces only and A-Z alone are folded.
    split = lambda text: [w.lower() for w in re.findall(rb"[^ \t-\r]+", (text or "").encode())] + ["end"]
    texts = {r.doc_id: split(r.text) for r in docs.collect()}
    # Small blocks and shares, so that many of them hold the same words and pairs.
    for sizes in ((None, None), (5_000, 20_000)):
        rows = katz.score(docs.withColumn("held_out", F.col("doc_id") % 5 == 0), *sizes).collect()
        words, once, probability = plain_katz([texts[r.doc_id] for r in rows if not r.held_out])
        assert len(rows) == len(texts) and any(r.held_out for r in rows)
        for row in rows:
            text = texts[row.doc_id]
            expected = sum(math.log10(probability(a, b)) for a, b in zip([None, *text], text))
            assert row.score == pytest.approx(expected), row.doc_id
    for first in [None, b"onlypair", *list(words)[:20]]:
        assert sum(probability(first, w) for w in words) + (once + 1) * probability(first, "unseen") == pytest.approx(1)


def test_base_scores_by_plain_counts(spark):
    texts = ["A b c", "a B", None, "b  b\tb x", "zz a"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1, "a B")], "doc_id long, text string")
    rows = katz.language_model_scores(docs).collect()
    training = Counter()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    for row in rows:
        if not row.held_out:
            training.update(tokens[row.doc_id])
    total, distinct = sum(training.values()), len(training)
    assert len(rows) == 6
    for row in rows:
        expected = sum(math.log10((training[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens[row.doc_id])
        assert row.base_score == pytest.approx(expected)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens[row.doc_id]), sum(training[t] > 0 for t in tokens[row.doc_id]), total)


def test_benchmark_passages(spark):
    item = " ".join(f"word{i}" for i in range(40))
    edited = item.replace("word1 ", "other ")
    half = " ".join(item.split()[:20])
    filler = " ".join(f"filler{i}" for i in range(70))
    docs = spark.createDataFrame(
        [(1, f"{filler} {item.upper()} {filler}"), (2, f"{filler}\n{edited} {filler}"), (3, f"{half} {filler}"), (4, None), (5, "")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (12, "")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert {i: (r.item_id, r.position) for i, r in rows.items()} == {1: (9, 70), 2: (9, 70)}
    assert rows[1].similarity == 1 and 0.8 <= rows[2].similarity < 1
    assert {r.doc_id for r in decontamination.keep_clean(docs, benchmark).collect()} == {3, 4, 5}


def test_shortened_benchmark_items_as_whole_documents(spark):
    item = [f"word{i}" for i in range(40)]
    texts = [item[:-1], item[:-2], item[3:], item[:20], ["other"] * 34, item[:4]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    rows = {r.doc_id: (r.position, r.similarity) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert rows == {0: (0, 35 / 36), 1: (0, 34 / 36), 2: (0, 33 / 36)}
    assert {r.doc_id for r in decontamination.keep_clean(docs, benchmark).collect()} == {3, 4, 5}


def test_kth_largest_in_a_long_skewed_column(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 10)
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 1.5).otherwise(F.exp(-F.col("id") / 50.0)).alias("x"))
    values = sorted((r.x for r in rows.collect()), reverse=True)
    for k in (1, 1667, 1668, 2500, 5000):
        assert resampling.kth_largest(rows, "x", k) == values[k - 1]


def test_resampling_prefers_target_like_texts(spark, larger_corpus):
    kept = queries.resampled_documents(spark, larger_corpus).join(
        queries.table(spark, larger_corpus, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = dict(kept)
    assert shares[1] > 0.85 and shares[0] < 0.2


def test_sample_is_as_large_as_the_good_part(spark, tmp_path):
    """Half of the made-up documents are junk."""
    texts = [(i, f"a plain sentence about day {i} " * 5 if i % 2 else f"buy{i} xx zz cheap qq " * 5) for i in range(200)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r.doc_id for r in queries.resampled_documents(spark, str(tmp_path)).where("kept").collect()]
    assert len(kept) == 100 and sum(i % 2 for i in kept) > 95


URLS = [None, "", "no-scheme", "http://A.Net/x?y", "http://net", "http://b.example.NET/en/1#t", "https://example.com/de/",
        "https://myexample.com/de/", "http://x.org/fr/a?b=/", "http://x.org/fr", "http://h?q=/p", "ftp://u/a://b/c"]


def test_url_parts_and_rules(spark):
    rows = url_filter.verdicts(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string"), queries.URL_RULES)
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows.collect()}
    assert found == {
        0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("a.net", "/x", "net/"), 4: ("net", "", None),
        5: ("b.example.net", "/en/1", "example.net/en/"), 6: ("example.com", "/de/", "example.com/de/"),
        7: ("myexample.com", "/de/", None), 8: ("x.org", "/fr/a", "org/fr/"), 9: ("x.org", "/fr", None),
        10: ("h", "", None), 11: ("u", "/a://b/c", None)}


def test_url_scores_by_plain_markov_models(spark):
    training = [("shop.net/aa", False)] * 3 + [("news.org/bb", True)] * 4 + [("news.org/ab", True)]
    counts = {True: Counter(), False: Counter()}
    positions = 0
    for text, accepted in training:
        text = "^" + text
        for at in range(1, len(text)):
            positions += 1
            for size in range(min(url_filter.DEPTH, at) + 1):
                counts[accepted][text[at - size:at], text[at]] += 1
                counts[accepted][text[at - size:at], None] += 1

    def probability(accepted, context, letter):
        shorter = probability(accepted, context[1:], letter) if context else 1 / len(url_filter.ALPHABET)
        n = counts[accepted]
        return (n[context, letter] + url_filter.PRIOR * shorter) / (n[context, None] + url_filter.PRIOR)

    def expected(text):
        text, total = "^" + text, 0.0
        for at in range(1, len(text)):
            context = text[max(0, at - url_filter.DEPTH):at]
            while counts[True][context, None] + counts[False][context, None] == 0 and context:
                context = context[1:]
            total += math.log(probability(True, context, text[at]) / probability(False, context, text[at]))
        return total / (len(text) - 1)

    urls = spark.createDataFrame(training, "symbols string, accepted boolean")
    asked = ["news.net/ab", "shop.org/aa", "zz", "news.org/bb"]
    rows = url_filter.score(spark.createDataFrame([(a,) for a in asked], "symbols string"), url_filter.train(urls)).collect()
    for row in rows:
        assert row.score == pytest.approx(expected(row.symbols)), row.symbols


def test_short_benchmark_items_as_exact_words(spark):
    texts = ["we saw Three  blind\nmice run", "three blind mice", "blind mice three", "three blind", None, "yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "three blind mice"), (8, " Yes "), (9, "three blind mice")], "item_id long, text string")
    rows = sorted(tuple(r) for r in decontamination.benchmark_passages(docs, benchmark).collect())
    assert rows == [(0, 7, 2, 1.0), (0, 9, 2, 1.0), (1, 7, 0, 1.0), (1, 9, 0, 1.0), (5, 8, 0, 1.0)]
    # A phrase inside a longer text does not condemn it.
    assert {r.doc_id for r in decontamination.keep_clean(docs, benchmark).collect()} == {0, 2, 3, 4}


def test_language_scores_by_plain_kernel():
    """Scores of stretches, each a plain set of n-grams; the text spans several steps of the operator."""
    rng = np.random.default_rng(4)
    model = language.LanguageModel(("a", "b"), rng.normal(size=(language.BUCKETS, 2)).astype(np.float32))
    texts = ["", "abc", "x", "".join(rng.choice(list("abcd e.É"), 3000)), None]
    together, language.TOGETHER = language.TOGETHER, 3
    try:
        found = np.concatenate([model.scores(part) for part in slices(pa.array(texts))])
    finally:
        language.TOGETHER = together
    for text, scores in zip(texts, found):
        data, expected = (text or "").encode(), np.zeros(2)
        for at in range(0, len(data), language.STRETCH):
            stretch = [b if b >= 128 or chr(b).isalpha() else 32 for b in data[at:at + language.STRETCH].lower()]
            buckets = set()
            for n in language.GRAMS:
                for i in range(len(stretch) - n + 1):
                    gram = n
                    for b in stretch[i:i + n]:
                        gram = gram * 0x01000193 % 2 ** 32 ^ b
                    buckets.add((gram * 0x9E3779B1 % 2 ** 32) >> 20)
            expected += model.weights[sorted(buckets)].sum(0) / max(len(buckets), 1) ** 0.5 * len(stretch)
        assert scores == pytest.approx(expected / max(len(data), 1), abs=1e-4)


def test_benchmark_passages_against_all_windows(spark):
    """Every window of every document against every item, by plain counts of five-word shingles."""
    rng = random.Random(11)
    items = {i: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.choice([30, 45]))] for i in range(6)}
    texts = {}
    for n in range(60):
        part = list(items[rng.randrange(6)])
        for _ in range(rng.randrange(4)):
            part[rng.choice([0, 1, 2, -2, -1, rng.randrange(len(part))])] = "edited"
        around = [[f"w{rng.randrange(500)}" for _ in range(rng.randrange(30))] for _ in range(2)]
        texts[n] = around[0] + part + around[1]
    shingled = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    expected = {}
    for n, text in texts.items():
        for item, words in items.items():
            windows, own = shingled(text), shingled(words)
            for at in range(max(len(windows) - len(own), 0) + 1):
                a, b = Counter(windows[at:at + len(own)]), Counter(own)
                similarity = (a & b).total() / (a | b).total()
                if similarity >= 0.8 and similarity > expected.get((n, item), (0, 0))[1]:
                    expected[n, item] = at, similarity
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    rows = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.position, r.similarity) for r in rows} == expected
    assert 10 < len(expected) < 60
