"""Quality rules for whole texts: length and repetition, then how well public vocabularies fit the words.

Natural text splits into few, varied and mostly whole-character pieces of a
public tokenizer. Encoded data, random strings and broken encodings take many
pieces per character, need byte pieces, or repeat a few pieces. Texts
outside the wide bands of their script are rejected.

Within a language, characters per token hardly vary, and each vocabulary has gaps of its own. So the usual
range of every language is measured over all texts under two vocabularies, and texts outside it are rejected too.
"""

from __future__ import annotations

import base64
import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.pieces import ranges
from weekdelta.llm.text_arrays import Texts, combine, slices, span_hashes, words
from weekdelta.session import checkpoint_root

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A language's usual range is measured if it has this many different texts that pass the base rules.
MEASURED_TEXTS = 100
#: Half the width of that range: in standard deviations (told from the quartiles), and at least as a share of the median.
DEVIATIONS, LEAST_WIDTH = 5, 0.1
#: Longer words are encoded in parts of so many characters, since the time for one word grows faster than its length.
WORD_PART = 200


class Vocabularies(NamedTuple):
    """Content of a SentencePiece model, and of a file of byte-level ranks (base64 token and rank on each line)."""

    pieces: bytes
    ranks: bytes


class Band(NamedTuple):
    """What a text of one script may measure."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: By script, told from the first bytes of the letters. Scripts that public vocabularies cover thinly
#: take more pieces a character and more byte pieces.
SCRIPTS = ("latin", "alphabetic", "dense")
BANDS = {
    "latin": Band(1.3, 8.0, 0.25, 3.0),
    "alphabetic": Band(0.6, 8.0, 0.60, 3.0),
    "dense": Band(0.25, 6.0, 0.98, 3.0),
}
_SCRIPT_OF = np.full(256, -1, np.int8)
_SCRIPT_OF[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC3, 0xCA)]] = 0
_SCRIPT_OF[0xCA:0xE0] = 1
_SCRIPT_OF[0xE0:0xF5] = 2

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double",
    "chars_per_rank": "double", "script": "string", "fits_script": "boolean",
}
FERTILITY = ("chars_per_token", "chars_per_rank")


@lru_cache(2)
def _vocabulary(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return processor, np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])


@lru_cache(2)
def _byte_vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """Letters, digits and other characters are encoded apart."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\s+", mergeable_ranks=known, special_tokens={})


def duplicates_before(keys: np.ndarray) -> np.ndarray:
    """Flags the entries that equal an earlier one."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def repetition(texts: Texts, found) -> tuple[np.ndarray, np.ndarray]:
    """Lines equal to an earlier line of their text, and words in a three-word window that the text repeats."""
    n = len(texts)
    edges = np.concatenate([texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1])
    begin = np.unique(edges[edges < len(texts.data)])
    end = np.append(begin[1:], len(texts.data))
    if len(begin):
        end = end - (texts.data[end - 1] == ord("\n"))
    holds_word = np.searchsorted(found.begin, end) > np.searchsorted(found.begin, begin)
    begin, end = begin[holds_word], end[holds_word]
    owner = texts.owner(begin)
    again = duplicates_before(combine(span_hashes(texts.data, begin, end), owner.astype(np.uint64)))
    lines = np.bincount(owner[again], minlength=n)

    repeated = np.zeros(len(found.hash), bool)
    windows = np.flatnonzero(found.text[2:] == found.text[:-2])
    if len(windows):
        keys = combine(*(found.hash[windows + i] for i in range(3)), found.text[windows].astype(np.uint64))
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        twice = windows[count[number] > 1]
        for i in range(3):
            repeated[twice + i] = True
    return lines, np.bincount(found.text[repeated], minlength=n)


def fit_of_vocabularies(texts: Texts, found, vocabularies: Vocabularies) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte tokens and token entropy in bits of each text, and its tokens under the second vocabulary.

    Every distinct word is encoded once.
    """
    processor, is_byte = _vocabulary(vocabularies.pieces)
    encode = _byte_vocabulary(vocabularies.ranks).encode_ordinary
    n = len(texts)
    _, example, number = np.unique(found.hash, return_index=True, return_inverse=True)
    whole = texts.data.tobytes()
    distinct = [whole[a:b].decode() for a, b in zip(found.begin[example].tolist(), found.end[example].tolist())]
    encoded = processor.encode(distinct, num_threads=1)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.fromiter((i for one in encoded for i in one), np.int64, int(sizes.sum()))
    each = sizes[number]
    ids = ids[ranges((np.cumsum(sizes) - sizes)[number], each)]
    owner = np.repeat(found.text, each)
    total = np.bincount(owner, minlength=n)
    pairs, count = np.unique(owner * len(is_byte) + ids, return_counts=True)
    spread = np.bincount(pairs // len(is_byte), count * np.log2(count), n)
    entropy = np.log2(np.maximum(total, 1)) - spread / np.maximum(total, 1)
    ranked = np.array([sum(len(encode(word[i:i + WORD_PART])) for i in range(0, len(word), WORD_PART)) for word in distinct], float)
    return total, np.bincount(owner[is_byte[ids]], minlength=n), entropy, np.bincount(found.text, ranked[number], n)


def measure(texts: Texts, vocabularies: Vocabularies) -> dict[str, np.ndarray]:
    found = words(texts)
    n_words = np.bincount(found.text, minlength=len(texts))
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[found.begin] += 1
    np.subtract.at(inside, found.end, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    chars = texts.totals(inside & ((texts.data & 0xC0) != 0x80))
    lines, repeated = repetition(texts, found)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    tokens, bytes_, entropy, ranked = fit_of_vocabularies(texts, found, vocabularies)
    per_token, byte_share = chars / np.maximum(tokens, 1), bytes_ / np.maximum(tokens, 1)
    letters = np.stack([texts.totals(_SCRIPT_OF[texts.data] == i) for i in range(len(SCRIPTS))])
    script = letters.argmax(0)
    low, high, most_bytes, least = np.array([BANDS[s] for s in SCRIPTS])[script].T
    fits = (per_token >= low) & (per_token <= high) & (byte_share <= most_bytes) & (entropy >= least)
    return dict(zip(MEASURES, (n_words, chars, texts.totals(SYMBOLS[texts.data]), lines, repeated, failed,
                               per_token, byte_share, entropy, chars / np.maximum(ranked, 1), np.array(SCRIPTS)[script], fits)))


def quality(text: Column, vocabularies: Vocabularies) -> Column:
    """A struct of :data:`MEASURES` for each whole text. NULL and empty texts have no words and fail the base rules."""
    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in MEASURES.items()))
    def measures(texts: pa.Array) -> pa.Array:
        parts = [measure(x, vocabularies) for x in slices(texts)]
        kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}
        return pa.StructArray.from_arrays(
            [pa.chunked_array([pa.array(p[name]).cast(kinds[kind]) for p in parts], kinds[kind]).combine_chunks()
             for name, kind in MEASURES.items()], list(MEASURES))

    return measures(text)


def _measured(docs: DataFrame, vocabularies: Vocabularies, *columns: Column) -> DataFrame:
    """``columns``, the measures ``q`` and the language (or else script) ``kind`` of every row, written and read again.

    The files stay in the shared checkpoint folder.
    """
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    path = f"{checkpoint_root(docs.sparkSession)}/weekdelta/quality/{uuid.uuid4().hex}"
    docs.select(*columns, quality(F.col("text"), vocabularies).alias("q"), language.alias("kind")) \
        .withColumn("kind", F.coalesce("kind", "q.script")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def usual_ranges(measured: DataFrame) -> dict[str, list[float]]:
    """Lowest and highest usual value of each of :data:`FERTILITY` by language, over all texts that pass the base rules.

    Texts with equal measures count once, so that a much copied text does not set the range.
    """
    different = measured.where("not q.base_failed").select("kind", *(f"q.{m}" for m in FERTILITY), "q.token_entropy").distinct()
    rows = different.groupBy("kind").agg(F.count("*").alias("n"), *(
        F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(m) for m in FERTILITY)).where(F.col("n") >= MEASURED_TEXTS).collect()
    ranges = {}
    for row in rows:
        ranges[row.kind] = []
        for low, middle, high in (row[m] for m in FERTILITY):
            width = max(DEVIATIONS * (high - low) / 1.349, LEAST_WIDTH * middle)
            ranges[row.kind] += [middle - width, middle + width]
    return ranges


def _kept(measured: DataFrame) -> Column:
    usual = F.lit(True)
    if ranges := usual_ranges(measured):
        known = F.element_at(F.create_map(*(x for kind, r in ranges.items() for x in (F.lit(kind), F.array(*map(F.lit, r))))), F.col("kind"))
        for i, name in enumerate(FERTILITY):
            usual &= F.coalesce(F.col(f"q.{name}").between(known[2 * i], known[2 * i + 1]), F.lit(True))
    return ~F.col("q.base_failed") & F.col("q.fits_script") & usual


def quality_rules(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``doc_id``, its measures and whether it is ``kept``, one row per row of ``docs``; repeated rows and NULL ids stay.

    The column ``lang``, if there is one, says which texts are compared with each other.
    """
    measured = _measured(docs, vocabularies, F.col("doc_id"))
    return measured.select("doc_id", "q.*", _kept(measured).alias("kept"))


def keep_good(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their own columns."""
    measured = _measured(docs, vocabularies, F.struct("*").alias("row"))
    return measured.where(_kept(measured)).select("row.*")
