"""JSON access through Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json`` (JVM-side, no Python) and
fields are then read by path. ``try_variant_get`` converts loosely (the string
"1" becomes the integer 1), so checks that need the JSON kind of a value look
at ``schema_of_variant`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant kinds that hold a JSON integer.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Stands after the text to show where it ends: the parser itself stops after the first value.
END = "end-of-text-7d1f6c2e"


def parse(text: Column, spark: SparkSession) -> Column:
    """Parse JSON text into a variant; null when the text is not exactly one JSON value.

    Of a key repeated in one object the last value counts, as in most JSON readers; Spark needs a setting for that,
    which is turned on here. ``spark`` is the session of the rows: a micro-batch has its own, with the settings that
    held when its stream started.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    ended = lambda p: (F.try_variant_get(p, "$[1]", "string") == END) & F.try_variant_get(p, "$[2]", "variant").isNull()
    # One element, so that the pair is parsed once and then looked at twice.
    return F.get(F.transform(F.array(pair), lambda p: F.when(ended(p), F.try_variant_get(p, "$[0]", "variant"))), 0)


def field(v: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` converted to ``spark_type``; null when absent or not convertible."""
    return F.try_variant_get(v, path, spark_type)


def sub(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT<...>, ARRAY<...>, BIGINT, STRING, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(kind(v), F.lit("OBJECT")), F.lit(False))


def strict_int(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON integer that fits an int, else null."""
    s = sub(v, path)
    return F.when(kind(s).isin(*INTEGER_KINDS), F.try_variant_get(s, "$", "int"))


def integer(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON integer that fits a bigint, else null; used for ids."""
    s = sub(v, path)
    return F.when(kind(s).isin(*INTEGER_KINDS), F.try_variant_get(s, "$", "bigint"))


def array_at(v: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>; null when absent, null or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def has_key(v: Column, key: str) -> Column:
    """True when the object ``v`` holds ``key``, even with a JSON null value."""
    return F.coalesce(
        F.array_contains(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.lit(key)),
        F.lit(False),
    )


def bind(v: Column, fields) -> list[Column]:
    """Bind (name, type) fields of a JSON object by name; absent keys and JSON nulls give null."""
    return [(integer(v, "$.id") if name == "id" else field(v, f"$.{name}", t)).alias(name) for name, t in fields]


def evaluate_once(df):
    """Return ``df`` unchanged, but as the output of a generator.

    Filters on the result are then not pushed below it. Without this,
    Catalyst pushes a filter such as ``error IS NULL`` through the projections
    and inlines their expressions into the predicate, which would parse each
    JSON payload once per reference instead of once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
