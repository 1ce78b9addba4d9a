"""Quality rules: word and line measures, and bands of compression ratios.

Prose of a given length compresses to a narrow range of ratios. Repetitive text, lists of separators and
padding fall below it, random characters and encoded data above it. Texts are compressed whole and in fixed
chunks, so that a long text cannot hide junk in a part of it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
#: Percent of words in repeated windows.
MOST_REPEATED = 30

#: Lowest and highest zstandard ratio (level 3, compressed / plain bytes) of acceptable text by length in bytes;
#: between two lengths the limits follow the logarithm of the length. Shorter texts have no limits. The upper limits lie
#: between the highest ratios of good English, German, French and Spanish text and, from 1024 bytes on, those of random letters and digits.
BANDS = [
    (128, 0.45, 1.00),
    (256, 0.50, 0.88),
    (512, 0.49, 0.75),
    (1024, 0.475, 0.66),
    (2048, 0.452, 0.62),
    (4096, 0.434, 0.60),
    (8192, 0.418, 0.59),
    (16384, 0.406, 0.58),
    (32768, 0.396, 0.58),
    (65536, 0.386, 0.58),
]
CHUNK_BYTES = 4096
#: A text is rejected if chunks outside the band for their length hold more than this share of its bytes.
MOST_BAD_CHUNKS = 0.25

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, kept boolean"

_MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LENGTHS = [math.log2(n) for n, _, _ in BANDS]


def limits(n_bytes: int) -> tuple[float, float]:
    """Lowest and highest acceptable ratio of a text of ``n_bytes``."""
    if n_bytes < BANDS[0][0]:
        return 0.0, math.inf
    at = math.log2(n_bytes)
    return float(np.interp(at, _LENGTHS, [b[1] for b in BANDS])), float(np.interp(at, _LENGTHS, [b[2] for b in BANDS]))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    windows = np.zeros(n, np.uint64)
    for i, factor in enumerate(_MULTIPLIERS):
        windows += ids[i : i + n] * factor
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None, compress) -> tuple:
    """The fields of ``MEASURES`` for one text; null counts as empty. ``compress`` maps bytes to bytes."""
    text = text or ""
    data = text.encode()
    words = data.split()  # on the six ASCII white-space characters, as bytes have no others
    n = len(words)
    seen: set[bytes] = set()
    duplicates = 0
    for line in data.split(b"\n"):
        if line in seen:
            duplicates += 1
        elif line.strip():
            seen.add(line)
    repeated = repeated_words(words)
    low, high = limits(len(data))
    ratio = len(compress(data)) / len(data) if data else 0.0
    bad = 0
    if len(data) > CHUNK_BYTES:
        for at in range(0, len(data), CHUNK_BYTES):
            chunk = data[at : at + CHUNK_BYTES]
            chunk_low, chunk_high = limits(len(chunk))
            bad += 0 if chunk_low <= len(compress(chunk)) / len(chunk) <= chunk_high else len(chunk)
    bad /= max(1, len(data))
    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED * n
    return (
        n,
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated,
        ratio,
        bad,
        failed,
        not failed and low <= ratio <= high and bad <= MOST_BAD_CHUNKS,
    )


def measures(text: Column | str) -> Column:
    """A struct of ``MEASURES`` for each text. ``kept`` is the verdict of all rules together."""

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        columns = list(zip(*(measure(t.as_py(), compress) for t in texts), strict=True)) or [[]] * 9
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return measured(text)
