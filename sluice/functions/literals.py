"""Reading text lines that hold a list of dicts in Python literal notation.

The grammar is the literal subset only: lists, tuples, dicts with string
keys, strings (single or double quotes, backslash escapes), integers, floats,
None, True and False, with trailing commas allowed. The text is parsed into a
syntax tree and walked; nothing is ever evaluated. The parser runs as an
Arrow-batched pandas UDF, one vectorised call per batch of lines.
"""

from __future__ import annotations

import ast
import json
import math

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_TYPE = StructType(
    [StructField("entries", ArrayType(StringType())), StructField("reason", StringType())]
)


class _NotLiteral(ValueError):
    pass


def _value(node):
    if isinstance(node, ast.Constant):
        v = node.value
        if v is None or isinstance(v, (bool, int, str)):
            return v
        if isinstance(v, float):
            if math.isfinite(v):
                return v
        raise _NotLiteral
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
        operand = node.operand
        if isinstance(operand, ast.Constant) and type(operand.value) in (int, float):
            return -operand.value if isinstance(node.op, ast.USub) else operand.value
        raise _NotLiteral
    if isinstance(node, (ast.List, ast.Tuple)):
        return [_value(e) for e in node.elts]
    if isinstance(node, ast.Dict):
        out = {}
        for k, v in zip(node.keys, node.values):
            if k is None or not (isinstance(k, ast.Constant) and isinstance(k.value, str)):
                raise _NotLiteral
            out[k.value] = _value(v)
        return out
    raise _NotLiteral


def parse_line(line):
    """(entries, reason): JSON text per dict, or a rejection reason."""
    if line is None:
        return None, "null_line"
    try:
        tree = ast.parse(line.strip(), mode="eval")
        node = tree.body
        value = _value(node)
        if not isinstance(node, (ast.List, ast.Tuple)) or not all(isinstance(e, dict) for e in value):
            return None, "not_list_of_dicts"
        # Escapes keep characters that a text cannot hold, such as one half of an emoji. Huge integers fail here.
        entries = [json.dumps(e) for e in value]
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None, "unparsable"
    return entries, None


@F.pandas_udf(RESULT_TYPE)
def _parse_batch(lines: pd.Series) -> pd.DataFrame:
    parsed = [parse_line(None if (x is None or (isinstance(x, float) and math.isnan(x))) else x) for x in lines]
    return pd.DataFrame({"entries": [p[0] for p in parsed], "reason": [p[1] for p in parsed]})


def parse_literal_list(line: Column) -> Column:
    """struct(entries, reason) for a column of literal-notation lines."""
    return _parse_batch(line)
