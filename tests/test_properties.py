"""Property tests: Spark text functions against plain-Python references, literal round trips,
and an index that does not change when identical envelopes are sent again."""

from __future__ import annotations

import json
import os
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.functions.literals import parse_line
from sluice.jobs import JOBS
from sluice.sources.tables import read_table
from tests.helpers import write_tables

ALPHABET = string.ascii_letters + string.punctuation + " \t\n\r\x0b\f" + "éß漢😀 " + '""'
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=40)
STOP = ["the", "a", "of", "é"]
PUNCT = set(T.PUNCTUATION)


def py_clean(s):
    if s is None:
        return None
    s = "".join(ch for ch in s if ch not in PUNCT)
    s = "".join(ch for ch in s if ord(ch) <= 0x7F)
    return s.replace('""', "").lower()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = df.select(
        "i", T.drop_words(F.col("s"), STOP).alias("d"), T.clean(F.col("s")).alias("c"),
        T.strip_doubled_quotes(F.col("s")).alias("q"),
    ).orderBy("i").collect()
    for r, v in zip(out, values):
        want = None if v is None else " ".join(t for t in v.split(" ") if t.lower() not in STOP)
        assert r["d"] == want
        assert r["c"] == py_clean(v)
        assert r["q"] == (None if v is None else v.replace('""', ""))


scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.floats(allow_nan=False, allow_infinity=False),
                    st.text(alphabet=string.ascii_letters + "'\"\\ é漢", max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)), max_leaves=8)
dict_lists = st.lists(st.dictionaries(st.text(alphabet=string.ascii_letters + "'\"", max_size=5), values, max_size=4), max_size=4)


@settings(max_examples=200, deadline=None)
@given(items=dict_lists, as_tuple=st.booleans(), trailing=st.booleans())
def test_literal_lines_round_trip(items, as_tuple, trailing):
    body = ", ".join(repr(d) for d in items)
    if trailing and items:
        body += ","
    line = f"({body}{',' if as_tuple and len(items) == 1 and not trailing else ''})" if as_tuple else f"[{body}]"
    entries, reason = parse_line("  " + line + "\n")
    assert reason is None
    assert [json.loads(e) for e in entries] == json.loads(json.dumps(items))


def test_identical_resends_do_not_change_the_index(spark, sf001, out_dir):
    msgs = read_table(spark, sf001, "topic_messages")
    resent = msgs.withColumn("offset", F.col("offset") + 100_000).withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 1 MILLISECOND"))
    folder = write_tables(
        spark, os.path.join(out_dir, "t"), topic_messages=msgs.unionByName(resent), title_index=read_table(spark, sf001, "title_index")
    )
    assert sorted(JOBS["key_fold"](spark, folder).collect()) == sorted(JOBS["key_fold"](spark, sf001).collect())
    assert sorted(JOBS["catalog_current"](spark, folder).collect()) == sorted(JOBS["catalog_current"](spark, sf001).collect())
