"""Chat formatting: round trips of invented texts, and trees of replies against
a walk that follows every answer."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import chat

TEMPLATE = chat.ChatTemplate()
# Texts made of pieces of control strings, made up for this test.
PIECES = st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "|im_end|>", "INST]", "s>", "/s>", "\n", "a", "é😀"]), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "sys\\n\ntem", ""]), PIECES), max_size=5))
def test_turns_are_read_back(turns):
    text, spans = TEMPLATE.write(turns)
    assert TEMPLATE.read(text) == turns
    assert [TEMPLATE.unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    marks = sum(text.count(c) for c in chat.CONTROLS)
    assert marks == 2 * len(turns)


def test_overlapping_controls_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(controls=("<a<", "<b>"))


def plain_paths(rows):
    """Every path from a root to a leaf: (tree, leaf, mean score, ids)."""
    by_id = {(r[0], r[1]): r for r in rows}
    answered = {(r[0], r[2]) for r in rows if (r[0], r[2]) in by_id}
    for tree, node in set(by_id) - answered:
        path = [node]
        while (up := by_id[tree, path[-1]][2]) is not None and (tree, up) in by_id:
            path.append(up)
        yield tree, node, sum(by_id[tree, n][5] or 0 for n in path) / len(path), path[::-1]


def test_best_branches_of_reply_trees(spark):
    draw = random.Random(3)
    rows = [(t, n, draw.choice([None, *range(max(0, n - 3), n)]) if n else None, "user", f"{t}.{n}", draw.choice([None, 0.5, 1.0, 2.0])) for t in range(6) for n in range(40)]
    rows += [(9, n, n - 1 if n else 77, "assistant", f"9.{n}", 1.0) for n in range(20)]  # a long chain below a missing message
    rows += [(10, 1, 2, "user", "circle", 1.0), (10, 2, 1, "user", "circle", 1.0), (10, 3, 1, "user", "below", 1.0), (10, 4, None, "user", "free", 1.0)]
    df = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.place): r for r in chat.format_conversations(df, best=2).collect()}
    want = {}
    for tree, leaf, score, path in sorted(plain_paths([r for r in rows if r[4] not in ("circle", "below")]), key=lambda p: (p[0], -p[2], -len(p[3]), p[1])):
        place = sum(t == tree for t, _ in want) + 1
        want[tree, place] = (leaf, score, [f"{tree}.{n}" if tree != 10 else "free" for n in path])
    assert set(got) == {k for k in want if k[1] <= 2}
    for key, row in got.items():
        leaf, score, texts = want[key]
        assert (row.leaf_id, [t for _, t in TEMPLATE.read(row.text)]) == (leaf, texts) and abs(row.score - score) < 1e-9


@pytest.mark.parametrize("source", ["small_dir", "odd_dir"])
def test_all_conversations(spark, source, request):
    turns = spark.read.parquet(f"{request.getfixturevalue(source)}/conversations.parquet")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(chat.threads(turns))).collect()}
    rows = {}
    for r in sorted(turns.collect(), key=lambda r: tuple((v is not None, v if v is not None else 0) for v in (r.turn, r.role, r.text))):
        rows.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    assert set(got) == set(rows)
    for conv, turns in rows.items():
        trained = "".join(t for role, t in turns if role == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(trained)
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_odd_messages(spark):
    schema = "tree_id long, node_id long, parent_id long, role string, text string, score double, tree string, place int"
    assert chat.format_conversations(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, None, None, None, "x", 1), (1, 1, None, "user", "b", 1.0, "x", 1), (1, 1, None, "user", "a", 1.0, "x", 1), (1, None, 1, "assistant", "c" * 300_000, 1.0, "x", 1)]
    got = {r.tree_id: TEMPLATE.read(r.text) for r in chat.format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: [("", "")], 1: [("user", "a"), ("assistant", "c" * 300_000)]}
