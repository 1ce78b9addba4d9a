"""Token ids of whole documents, from a ``tokenizers`` file, as packed little-endian 32-bit integers."""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from sluice.llm.units import CACHE_UNITS, UnitCache

PACKED = np.dtype("<u4")


def ship(spark: SparkSession, tokenizer_path: str) -> str:
    """Send a tokenizer file to every executor, also those that join later; returns its name there."""
    spark.sparkContext.addFile(tokenizer_path)
    return tokenizer_path.rstrip("/").rpartition("/")[2]


@lru_cache(maxsize=2)
def encoder(file_name: str, cache_units: int = CACHE_UNITS) -> UnitCache:
    """Encodes texts without adding special tokens; their names in a text are ordinary text.

    The file's BPE model gets each match of the split pattern by itself, as the library's own splitting of a text takes
    longer than all else. Models write each byte as one character, of those that are easy to print if possible.
    """
    from tokenizers import Tokenizer

    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    letters = "".join(chr(b if b in plain else 256 + rest.index(b)) for b in range(256))
    tokenize = Tokenizer.from_file(SparkFiles.get(file_name)).model.tokenize

    def encode(pieces: list[str]) -> list[bytes]:
        return [array("I", [t.id for t in tokenize(charmap_decode(p.encode(), "strict", letters)[0])]).tobytes() for p in pieces]

    return UnitCache(encode, cache_units)
