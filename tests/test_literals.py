"""Literal-notation list lines: parsed without evaluation.

All lines below, including the hostile and broken ones, are made up for these tests.
"""

from __future__ import annotations

import ast
import json

import pytest

from sluice.functions.literals import parse_line

VALID = [
    "[{'a': 1, 'b': 'x'}]",
    "({'a': None, 'b': True},)",
    "[{'a': [1, 2.5, -3]}, {'b': {'c': 'd'}},]",
    '[{"a": "it\\"s"}]',
    "  [{'a': 'caf\\u00e9'}]\n",
    "[{'a': ('t', 1)}]",
]


@pytest.mark.parametrize("line", VALID)
def test_valid_lines_match_literal_reading(line):
    entries, reason = parse_line(line)
    assert reason is None
    expected = ast.literal_eval(line.strip())
    as_json = [json.loads(json.dumps(d, default=list)) for d in expected]
    assert [json.loads(e) for e in entries] == json.loads(json.dumps(as_json))


@pytest.mark.parametrize(
    "line,reason",
    [
        (None, "null_line"),
        ("[{'a': 1}", "unparsable"),
        ("[{'a': 1}] extra", "unparsable"),
        ("__import__('os')", "unparsable"),
        ("[{'a': f(1)}]", "unparsable"),
        ("[{1: 'a'}]", "unparsable"),
        ("{'a': 1}", "not_list_of_dicts"),
        ("[{'a': 1}, 2]", "not_list_of_dicts"),
        ("None", "not_list_of_dicts"),
        ("True", "not_list_of_dicts"),
    ],
)
def test_rejected_lines(line, reason):
    assert parse_line(line) == (None, reason)


def test_empty_list_is_accepted():
    assert parse_line("[]") == ([], None)
