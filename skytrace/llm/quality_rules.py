"""Quality rules: compression bands and word statistics decide which texts to keep.

Repetitive text compresses far better than prose and random text hardly at
all.  Each text is compressed whole and in fixed chunks with zstandard; a text
is rejected when its ratio (compressed by plain bytes) leaves the band for its
length.  Short texts compress less, so each length has limits of its own.

The lower limits only catch repetition: they lie under the ratios of real prose
in scripts of one, two and three bytes a letter, and above most texts that say
every word five times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skytrace.llm.rows import with_columns
from skytrace.llm.textbytes import SPACED_WORDS, Texts, byte_class, shingles, within
from skytrace.sources.tables import read_table

SYMBOLS = byte_class("#*$%&|<>")


@dataclass(frozen=True)
class Band:
    """Limits of the compression ratio for texts of at least ``length`` bytes."""

    length: int
    low: float
    high: float


@dataclass(frozen=True)
class Rules:
    """Limits of the rules."""

    min_words: int = 10
    window: int = 5
    max_repeated_percent: int = 20
    chunk_bytes: int = 4096
    #: a text fails when more than this share of its chunks leaves the band
    max_bad_chunks: float = 0.5
    level: int = 3
    bands: tuple[Band, ...] = (
        Band(0, 0.0, 9.0),
        Band(200, 0.33, 0.92),
        Band(1000, 0.20, 0.70),
        Band(4000, 0.18, 0.62),
        Band(16000, 0.16, 0.60),
        Band(64000, 0.14, 0.60),
    )


SCHEMA = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("bad_chunks", T.DoubleType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    begin, end, text = texts.lines()
    letters = np.concatenate([[0], np.cumsum(SPACED_WORDS[texts.data])])
    filled = letters[end] > letters[begin]
    text = text[filled]
    keys = within(text, texts.hashes(begin[filled], end[filled]))
    _, firsts = np.unique(keys, return_index=True)
    size = len(texts)
    return np.bincount(text, minlength=size) - np.bincount(text[firsts], minlength=size)


def repeated_words(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words and those inside a window of words found twice or more."""
    words = texts.words(SPACED_WORDS)
    counts = np.diff(words.first)
    at, hashes = shingles(words, window, short=False)
    keys = within(words.text[at], hashes)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words.text) + 1, dtype=np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + window, -1)
    covered = np.cumsum(change)[:-1] > 0
    return counts, np.bincount(words.text[covered], minlength=len(texts))


def compression(texts: Texts, rules: Rules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the ratio as a whole, the share of chunks outside their band, the verdict."""
    packer = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    floors = np.array([band.length for band in rules.bands])

    def measure(piece: memoryview) -> tuple[float, bool]:
        ratio = len(packer.compress(piece)) / len(piece)
        band = rules.bands[int(np.searchsorted(floors, len(piece), "right")) - 1]
        return ratio, band.low <= ratio <= band.high

    data = memoryview(np.ascontiguousarray(texts.data))
    ratio, bad, good = np.ones(len(texts)), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
    step = rules.chunk_bytes
    for i, (begin, end) in enumerate(zip(texts.starts[:-1].tolist(), texts.starts[1:].tolist(), strict=True)):
        if begin == end:
            continue
        ratio[i], good[i] = measure(data[begin:end])
        if end - begin >= 2 * step:
            # the last chunk takes the rest, so no chunk is too short to judge
            cuts = [*range(begin, end - step + 1, step)]
            chunks = [measure(data[a:b])[1] for a, b in zip(cuts, [*cuts[1:], end], strict=True)]
            bad[i] = chunks.count(False) / len(chunks)
            good[i] &= bad[i] <= rules.max_bad_chunks
    return ratio, bad, good


def measure(texts: Texts, rules: Rules) -> dict[str, np.ndarray]:
    """All columns of ``SCHEMA`` for a slice of texts."""
    counts, repeated = repeated_words(texts, rules.window)
    characters = SPACED_WORDS[texts.data] & ((texts.data & 0xC0) != 0x80)
    failed = (counts < rules.min_words) | (100 * repeated > rules.max_repeated_percent * counts)
    ratio, bad, good = compression(texts, rules)
    return {
        "n_words": counts,
        "word_chars": texts.per_text(characters),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated,
        "ratio": ratio,
        "bad_chunks": bad,
        "base_failed": failed,
        "kept": ~failed & good,
    }


def judge(docs: DataFrame, text: str = "text", rules: Rules | None = None) -> DataFrame:
    """All columns of ``docs`` plus the measures and the verdict ``kept``.

    A null or empty text has no words and is not kept.  Columns of ``docs``
    named like a measure are replaced by it.  Rows are judged one by one, so
    repeated rows give repeated results, and nothing is shuffled.
    """
    rules = rules or Rules()
    return with_columns(docs, text, SCHEMA, lambda texts, rows: measure(texts, rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the keep verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).drop("text")
