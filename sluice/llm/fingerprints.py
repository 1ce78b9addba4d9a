"""I-Match fingerprints over random lexicons of many sizes, so that an edit changes only some signatures.

Terms that are too common or too rare in the corpus say little about a text. The rest is the band. The distinct terms of
a text that are in a lexicon are sorted and hashed to one signature. One lexicon is the whole band. The others form
``SERIES`` random series, in each of which a lexicon holds half the terms of the one before, from an eighth of the band
down to a two-thousandth. Small lexicons thus tell long texts that keep most of their terms, large ones short texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.json import evaluate_once

#: Share of documents that hold a term: the band of inverse document frequency runs from ln(8) to ln(5,000).
MOST_COMMON = 1 / 8
LEAST_COMMON = 1 / 5_000
SERIES = 8
#: The largest lexicon of a series holds one term in 2 ** LARGEST, the smallest one in 2 ** SMALLEST.
LARGEST, SMALLEST = 3, 11
#: The lexicon is kept as a table of this many bytes at any size of the corpus; terms share entries by hash.
TABLE = 1 << 20

_SIZE, _TERM, _SIGNATURE = 4, 52, 24  # bits of a lexicon's size within its series, of a term and of a signature


def terms(text: Column) -> Column:
    """Distinct hashes of the lower-case words of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _entry(term: Column) -> Column:
    return F.shiftrightunsigned(term, 44)


def lexicon(documents: DataFrame, text: str = "text") -> bytes:
    """The terms of the band as a table: byte 1 at the entry of each, 0 elsewhere.

    In a corpus too small for the band's limits, terms need two documents and may be in two.
    """
    total = documents.count()
    counts = documents.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2, LEAST_COMMON * total), max(2, MOST_COMMON * total)))
    place = _entry(F.col("term")) + 1  # the bitmap functions count from 1
    maps = band.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((TABLE // 32768, 32768), np.uint8)
    for at, bits in maps.collect():  # one row of 4 KB for 32,768 entries
        table[at - 1] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return table.tobytes()


def with_signatures(documents: DataFrame, table: bytes, text: str, name: str) -> DataFrame:
    """Add ``name``: the signatures of ``text``, one for each lexicon that it has terms of.

    A lexicon with the same terms of the text as the next smaller one of its series adds none. A text without terms in the
    band is known by all its terms; one without words has no signatures. Null counts as empty.
    """
    in_band = lambda t: F.substr(F.lit(table), (_entry(t) + 1).cast("int"), F.lit(1)) == F.lit(b"\x01")
    # Each step is computed once and stored, as the next one refers to it for every term.
    rows = evaluate_once(documents.withColumn("_all", terms(F.col(text))))
    rows = evaluate_once(rows.withColumn("_band", F.filter("_all", in_band)))
    used = F.when(F.size("_band") > 0, F.col("_band")).otherwise(F.col("_all"))
    rows = evaluate_once(rows.withColumn("_band", used).drop("_all"))
    codes = [F.transform("_band", lambda t: _code(t, SERIES, F.lit(0))), *[_series_codes("_band", series) for series in range(SERIES)]]
    rows = evaluate_once(rows.withColumn("_codes", F.sort_array(F.concat(*codes))).drop("_band"))

    # Smaller lexicons come first and lie within larger ones, so one running hash over a series gives all its signatures.
    lexicon_of = lambda c: F.shiftright(c, _TERM)
    signed = lambda state: F.shiftleft(state["lexicon"], _SIGNATURE).bitwiseOR(F.shiftrightunsigned(state["hash"], 64 - _SIGNATURE))

    def step(state: Column, code: Column) -> Column:
        lexicon = lexicon_of(code)
        same_series = F.shiftright(lexicon, _SIZE) == F.shiftright(state["lexicon"], _SIZE)
        return F.struct(
            lexicon.alias("lexicon"),
            F.xxhash64(F.when(same_series, state["hash"]).otherwise(F.lit(0).cast("long")), code).alias("hash"),
            F.when(lexicon == state["lexicon"], state["done"]).otherwise(F.array_append(state["done"], signed(state))).alias("done"),
        )

    start = F.struct(F.lit(-1).cast("long").alias("lexicon"), F.lit(0).cast("long").alias("hash"), F.array().cast("array<bigint>").alias("done"))
    signatures = F.aggregate("_codes", start, step, lambda state: F.filter(F.array_append(state["done"], signed(state)), lambda s: s >= 0))
    return evaluate_once(rows.withColumn(name, signatures).drop("_codes"))


def _series_codes(band: str, series: int) -> Column:
    """The codes of those terms that are in any lexicon of a series."""

    def draw(term: Column) -> Column:
        """Random bits of a term, other ones for each series; those that find it in the band's table are left out."""
        bits = term if series % 2 else F.xxhash64(term, F.lit(series // 2))
        return F.shiftrightunsigned(bits, SMALLEST * (series // 2)).bitwiseAND(F.lit(2**SMALLEST - 1))

    chosen = F.filter(band, lambda term: draw(term).bitwiseAND(F.lit(2**LARGEST - 1)) == 0)
    return F.transform(chosen, lambda term: _code(term, series, SMALLEST - _zeros(draw(term))))


def _zeros(bits: Column) -> Column:
    """How many of the lowest bits are 0."""
    marked = bits.bitwiseOR(F.lit(2**SMALLEST))
    return F.bit_count(marked.bitwiseAND(-marked) - 1)


def _code(term: Column, series: int, size: Column) -> Column:
    lexicon = F.lit(series << _SIZE).bitwiseOR(size.cast("long"))
    return F.shiftleft(lexicon, _TERM).bitwiseOR(F.shiftrightunsigned(term, 64 - _TERM))


def as_text(signatures: Column | str) -> Column:
    """Signatures as hexadecimal text of eight digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of series in which two texts agree on a lexicon, of those that either has terms of; 1 if neither has any."""
    series = lambda signatures: F.size(F.array_distinct(F.transform(signatures, lambda s: F.shiftright(s, _SIGNATURE + _SIZE))))
    either = series(F.concat(one, other))
    return F.when(either == 0, 1.0).otherwise(series(F.array_intersect(one, other)) / either)


def with_next(documents: DataFrame, columns: list[str], keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger key; the last row gets the first one's.

    ``keys`` holds the same keys, cheap to read. They are whole numbers, none null; rows with equal keys follow each other by a
    hash of ``columns``. Rows are dealt out by ranges of keys, twice as many as there are shuffle
    partitions. The first row of a range also visits the range before it.
    """
    ranges = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = keys.select(F.min(key), F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()
    if firsts is None or firsts[0] is None:
        return documents.withColumns({f"next_{c}": F.col(c) for c in columns})
    starts = sorted({firsts[0], *firsts[1]})
    own = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col(key))) - 1
    homes = F.when(F.col(key).isin(starts), F.array(F.struct(own.alias("range"), F.lit(False).alias("visits")), F.struct(F.pmod(own - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("visits"))))
    rows = documents.withColumn("_home", F.explode(F.coalesce(homes, F.array(F.struct(own.alias("range"), F.lit(False).alias("visits"))))))
    rows = rows.withColumns({"_range": F.col("_home.range"), "_visits": F.col("_home.visits")}).drop("_home")
    order = Window.partitionBy("_range").orderBy("_visits", key, F.xxhash64(*columns))
    return rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _visits").drop("_range", "_visits")
