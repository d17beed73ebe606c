"""Repeated passages against a comparison of all windows. The texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from weekdelta.llm import repeats
from weekdelta.llm.text_arrays import Texts


def expected(texts, length):
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if windows[t[i:i + length]] > 1:
                gone[i:i + length] = True
        begins, _ = repeats._runs(gone)
        left = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), len(begins), hashlib.sha256(left).hexdigest()))
    return out


def made_up(seed):
    """Texts that share passages with small changes, repeat themselves, or hold one byte over and over."""
    rng = random.Random(seed)
    words = ["stone", "river", "är", "of", "the", "\0", "日本", "x"]
    passage = lambda n: " ".join(rng.choices(words, k=n))
    shared = [passage(rng.randint(5, 60)) for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [rng.choice(shared) if rng.random() < .6 else passage(rng.randint(1, 30)) for _ in range(rng.randint(0, 6))]
        text = " ".join(parts)
        if text and rng.random() < .4:
            at = rng.randrange(len(text))
            text = text[:at] + "!" + text[at + 1:]
        texts.append(text)
    return texts + ["", "a" * 300, "ab" * 100, texts[0], texts[0], "a" * 39, "a" * 41]


@pytest.mark.parametrize("length", [1, 2, 7, 40])
def test_windows_of_a_block(length):
    for seed in range(5):
        texts = [t.encode() for t in made_up(seed) if t]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = repeats.repeated_windows(Texts(np.frombuffer(b"".join(texts), np.uint8), offsets), length)
        windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
        want = [i + length <= len(t) and windows[t[i:i + length]] > 1 for t in texts for i in range(len(t))]
        assert found.tolist() == want


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_removed_bytes(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = made_up(11) + made_up(12)
    rows = [(i, t, 1, "k") for i, t in enumerate(texts)] + [(None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, key string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeated_passages(frame, 40).collect()}
    want = expected([t.encode() for t in texts], 40)
    assert found == {**dict(enumerate(want)), None: (0, 0, 0, hashlib.sha256().hexdigest())}


def test_long_text_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(1)
    text = "".join(map(chr, rng.integers(97, 123, 9_000_000)))
    text = text[:-500] + text[4_193_000:4_193_500]
    row = repeats.repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_removed, row.begins, row.ends) == (1000, [4_193_000, len(text) - 500], [4_193_500, len(text)])


def test_no_documents(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
