"""Tokenizer-based operators against their libraries and plain Python. All texts here are made up for the tests."""

import base64
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from weekdelta.llm import fertility, near_duplicates, pieces, queries, token_counts
from weekdelta.llm.text_arrays import slices, words

ODD = ["", None, " ", "   ", "a", "a   b\n\n c  \n", "don't 'tis 's's we'll they've '  'll x'", "!'s a's '' ''s",
       "<|endoftext|>a<|endoftext|><|endoftext|>  ", "x" * 5000, "ab1" * 3000, "--" * 3333, "aaaaaaa aaaa aaaaa",
       "漢字かな交じり文 é  x\u0085y \x1c z\x1f w", "😀😀 👍🏽", "١٢٣ ½ Ⅷ", "\0 \0a", "<s> </s> <unk> <0x0A>", "龘龘a龘 龘"]


def made_up(n, extra=()):
    rng = random.Random(5)
    parts = [*"ab 'strevlmd1!é\n\t漢  |#", "the", "ing", " of", *extra]
    return [*ODD, *("".join(rng.choice(parts) for _ in range(rng.randrange(70))) for _ in range(n))]


def test_token_counts_equal_the_library():
    path = token_counts.tokenizer_file("byte_bpe_50k.json")
    texts = made_up(3000, ["<|endoftext|>"])
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]
    transducer = token_counts.Transducer(Path(path).read_text(encoding="utf-8"))
    found = np.concatenate([transducer.count(part) for part in slices(pa.array(texts), 5000)])
    assert found.tolist() == expected


def test_pieces_equal_the_library_and_decode(piece_model):
    texts = made_up(3000)
    expected = sentencepiece.SentencePieceProcessor(model_proto=piece_model).encode([t or "" for t in texts], num_threads=1)
    model, found, restored = pieces.PieceModel(piece_model), [], []
    for part in slices(pa.array(texts), 5000):
        ids, sizes = model.encode(part)
        found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
        data, lengths = model.decode(ids, sizes)
        restored += [x.tobytes().decode() for x in np.split(data, np.cumsum(lengths)[:-1])]
    assert found == expected
    assert restored == [t or "" for t in texts]


def test_words_are_runs_between_ascii_space():
    texts = made_up(500)
    part = next(slices(pa.array(texts), 1 << 30))
    found = words(part, lower=True)
    expected = [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]
    spelled = [(int(t), part.data[a:b].tobytes().lower()) for t, a, b in zip(found.text, found.begin, found.end)]
    assert spelled == expected
    hashes = {}
    assert all(hashes.setdefault(w, h) == h for (_, w), h in zip(expected, found.hash))
    assert len(set(hashes.values())) == len(hashes)


def plain_measures(text):
    text = text or ""
    found = re.findall("[^\x20\x09-\x0D]+", text)
    windows, repeated, seen, lines = Counter(zip(found, found[1:], found[2:])), set(), set(), 0
    for i, window in enumerate(zip(found, found[1:], found[2:])):
        if windows[window] > 1:
            repeated |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_quality_measures():
    texts = made_up(2000, ["a a a ", "\nthe the\n"])
    parts = [fertility.measure(part, queries.vocabularies()) for part in slices(pa.array(texts), 5000)]
    found = zip(*(np.concatenate([p[name] for p in parts]).tolist() for name in list(fertility.MEASURES)[:5]))
    assert list(found) == [plain_measures(t) for t in texts]


def test_vocabulary_measures_by_the_libraries():
    texts, vocabularies = made_up(300, ["|||", "straße", "ления"]), queries.vocabularies()
    parts = [fertility.measure(part, vocabularies) for part in slices(pa.array(texts), 5000)]
    pieces_of = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabularies.ranks.splitlines())}
    encoding = tiktoken.Encoding("plain", pat_str=r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\s+", mergeable_ranks=ranks, special_tokens={})
    names = ("chars_per_token", "byte_share", "token_entropy", "chars_per_rank")
    for text, *found in zip(texts, *(np.concatenate([p[n] for p in parts]) for n in names)):
        split = re.findall("[^\x20\x09-\x0D]+", text or "")
        ids = [i for w in split for i in pieces_of.encode(w)]
        ranked = sum(len(encoding.encode_ordinary(w[i:i + fertility.WORD_PART])) for w in split for i in range(0, len(w), fertility.WORD_PART))
        shares = np.array(list(Counter(ids).values())) / max(len(ids), 1)
        size = sum(map(len, split))
        assert found == pytest.approx([size / max(len(ids), 1), sum(map(pieces_of.is_byte, ids)) / max(len(ids), 1),
                                       -(shares * np.log2(shares)).sum(), size / max(ranked, 1)])


def test_fertility_tells_junk_from_each_language(spark, larger_corpus):
    """Among documents that pass the base rules, the usual ranges alone reject most junk and nearly no good text."""
    rows = queries.quality_rules(spark, larger_corpus).where("not base_failed").join(
        queries.table(spark, larger_corpus, "labels").dropDuplicates(["doc_id"]), "doc_id").select("quality", "kept").collect()
    rejected = {q: np.mean([not r.kept for r in rows if r.quality == q]) for q in (0, 1)}
    assert rejected[0] > 0.7 and rejected[1] < 0.005


def test_fertility_rejects_encoded_data_and_keeps_prose(spark):
    rng = random.Random(1)
    encoded = " ".join("".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=") for _ in range(60)) for _ in range(60))
    prose = ("The ferry left before sunrise, and nobody on the pier noticed how quietly the old captain had gone. "
             "Three villages along the northern shore still keep a lamp burning for him each winter. My grandmother "
             "says that storms used to arrive without any warning; today we read about them days ahead, yet people "
             "continue to check the sky, the gulls and the colour of the water before they untie a single rope.")
    docs = spark.createDataFrame([(1, prose), (2, encoded), (3, "too short")], "doc_id long, text string")
    assert [r.doc_id for r in fertility.keep_good(docs, queries.vocabularies()).collect()] == [1]


def plain_simhash(text, shingle):
    import xxhash
    found = (text or "").encode().lower().split()
    parts = [b" ".join(found[i:i + shingle]) for i in range(max(len(found) - shingle + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_entries_of_fingerprints_are_never_broadcast(spark):
    """A few fingerprints look small, but each has over a hundred entries."""
    pairs = near_duplicates.close_pairs(spark.createDataFrame([(0,), (7,), (-1,)], "fingerprint long"), 3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in pairs.distinct().collect()] == [(0, 7)]


def test_groups_of_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g")], "doc_id long, text string")
    for found in (near_duplicates.near_duplicates(docs), near_duplicates.keep_one(docs)):
        found.collect()  # Joins can still turn into broadcasts while they run.
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdef") for _ in range(3)) for _ in range(60)]
    texts = [None, "", "one", "ONE"]
    for _ in range(150):
        changed = list(base)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(60)] = rng.choice(base)
        texts.append(" ".join(changed))
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[9])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: plain_simhash(t, 3) for i, t in rows if i is not None}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", group[row.doc_id])
    assert len(set(group.values())) > 2
