"""The parser for documents of any depth against Python's own."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.functions import deep_json
from stocktake.sources.link_trees import flatten_link_trees, walk_links

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
)


@settings(max_examples=300, deadline=None)
@given(VALUES, st.sampled_from([None, 0, 1, 4]))
def test_parses_like_the_standard_parser(value, indent):
    text = json.dumps(value, indent=indent)
    assert deep_json._loads_deep(f" {text}\n") == value


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(['{', '}', '[', ']', ',', ':', '"a"', '1', '01', '-', 'null', 'NaN', 'tru', ' ', '1e5', '"\\x"']), max_size=8).map("".join))
def test_refuses_what_the_standard_parser_refuses(text):
    try:
        want = json.loads(text, parse_constant=deep_json._refuse)
    except ValueError:
        with pytest.raises(ValueError):
            deep_json._loads_deep(text)
    else:
        assert deep_json._loads_deep(text) == want


def test_tree_of_100000_levels(spark):
    # A made-up bookmark tree: one link in each folder, the next folder behind it.
    levels = 100_000
    link = '{"type": "url", "name": "%d", "url": "u"}'
    body = "".join('{"children": [' + link % i + ", " for i in range(levels)) + "1" + "]}" * levels
    docs = spark.createDataFrame([(1, "o", body), (2, "o", body[:-1]), (3, "o", link % 7), (4, "o", '[NaN, %s]' % (link % 8))], "doc_id long, owner string, body string")
    rows = flatten_link_trees(docs).select("doc_id", "pos", "title").collect()
    assert [r.title for r in sorted(r for r in rows if r.doc_id == 1)] == [str(i) for i in range(levels)]
    assert [r.title for r in rows if r.doc_id != 1] == ["7"]


def test_deep_names_are_written_as_text():
    deep = "[" * 50_000 + '{"a": 1, "b": [2, "é"]}' + "]" * 50_000
    assert walk_links('{"type": "url", "name": %s, "url": "u"}' % deep) == [(deep, "u")]
