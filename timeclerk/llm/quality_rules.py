"""Quality rules: texts whose compression ratio leaves the band for their length go.

Repetitive text compresses far better than prose of the same length, and random
or encoded data hardly compresses. zstandard measures both over the whole text,
and again over its fixed chunks, so that a long text isn't kept for a good
average while much of it is junk. Letters of small alphabets count as one byte each,
so that a script isn't taken for repetitive because UTF-8 gives it longer codes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.tables import read

#: Length in bytes, then the lowest and highest compressed size over size that
#: prose of this length has; between two lengths the limits follow the logarithm
#: of the length. Short texts compress less, as little of them repeats yet. The lowest
#: leave room below license texts, whose set phrases repeat more than other prose does.
BANDS = [
    (128, 0.55, 1.50),
    (256, 0.46, 1.00),
    (512, 0.40, 0.90),
    (1_024, 0.36, 0.80),
    (2_048, 0.33, 0.73),
    (4_096, 0.30, 0.68),
    (8_192, 0.28, 0.66),
    (16_384, 0.26, 0.65),
    (32_768, 0.25, 0.65),
    (65_536, 0.24, 0.65),
    (1_048_576, 0.18, 0.65),
]
LENGTHS, LOWEST, HIGHEST = zip(*((math.log2(n), low, high) for n, low, high in BANDS))
#: A single chunk of good prose strays further than a whole text of its length.
CHUNK_SLACK = 0.04
CHUNK_BYTES = 4_096
#: A text goes if more than this share of its full chunks leave the band.
MAX_BAD_CHUNKS = 0.25
LEVEL = 3
#: From here on come scripts of thousands of characters, whose longer codes are needed.
LARGE_SCRIPTS = 0x2E80
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, prose_like boolean, n_chunks long, n_bad_chunks long"
)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def in_band(n_bytes: int, ratio: float, slack: float = 0.0) -> bool:
    length = math.log2(max(n_bytes, 1))
    low, high = np.interp(length, LENGTHS, LOWEST), np.interp(length, LENGTHS, HIGHEST)
    return bool(low - slack <= ratio <= high + slack)


def letter_bytes(text: str) -> bytes:
    """``text`` with one byte for each letter of a small alphabet, three for other characters."""
    if text.isascii():
        return text.encode()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    short = np.where(codes < 0x80, codes, codes & 0x7F | 0x80)
    large = codes >= LARGE_SCRIPTS
    if not large.any():
        return short.astype(np.uint8).tobytes()
    codes = np.column_stack([np.where(large, codes >> 12 | 0xE0, short), codes >> 6 & 0x3F | 0x80, codes & 0x3F | 0x80])
    return codes.astype(np.uint8)[np.column_stack([np.ones(len(codes), bool), large, large])].tobytes()


def measure_text(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``FIELDS`` for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    letters = letter_bytes(text or "")
    size = len(letters)
    ratio = len(compressor.compress(letters)) / size if size else 0.0
    chunks = range(0, size - CHUNK_BYTES + 1, CHUNK_BYTES) if size >= 2 * CHUNK_BYTES else ()
    bad = sum(
        not in_band(CHUNK_BYTES, len(compressor.compress(letters[i : i + CHUNK_BYTES])) / CHUNK_BYTES, CHUNK_SLACK)
        for i in chunks
    )
    return (
        len(words),
        len(text or "") - spaces,
        len(data) - len(data.translate(None, SYMBOLS)),
        repeated_lines(data),
        repeated_window_words(words),
        ratio,
        in_band(size, ratio),
        len(chunks),
        bad,
    )


def _measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    names = [field.split()[0] for field in FIELDS.split(", ")]
    for texts in batches:
        yield pd.DataFrame([measure_text(text, compressor) for text in texts], columns=names)


def measures(text: Column | str) -> Column:
    """``FIELDS`` of each text as a struct.

    Not deterministic in name only, so that Spark never runs it again for a filter.
    """
    return F.pandas_udf(_measure, FIELDS).asNondeterministic()(text)


def base_failed(measured: Column) -> Column:
    """Too few words, or more than half of the words inside repeated windows."""
    return (measured["n_words"] < MIN_WORDS) | (
        100 * measured["n_repeat_words"] > MAX_REPEAT_PERCENT * measured["n_words"]
    )


def passes(measured: Column) -> Column:
    """Whether a text stays: it passes the word rules and compresses like prose."""
    return (
        ~base_failed(measured)
        & measured["prose_like"]
        & (measured["n_bad_chunks"] <= MAX_BAD_CHUNKS * measured["n_chunks"])
    )


def keep_passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns as they were.

    Null and empty texts have no words and go. Equal rows are judged alike, each
    by itself; an empty table stays empty; further columns may have any name.
    """
    judged = docs.select(F.struct("*").alias("row"), measures(docs[text]).alias("measured"))
    return judged.filter(passes(F.col("measured"))).select("row.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its word statistics, its compression ratio and the verdict."""
    docs = read(spark, data_dir, "documents")
    measured = F.col("measured")
    return docs.select("doc_id", measures("text").alias("measured")).select(
        "doc_id",
        "measured.n_words",
        "measured.word_chars",
        "measured.n_symbols",
        "measured.n_dup_lines",
        "measured.n_repeat_words",
        base_failed(measured).alias("base_failed"),
        passes(measured).alias("kept"),
        "measured.ratio",
        "measured.n_chunks",
        "measured.n_bad_chunks",
    )
