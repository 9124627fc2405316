"""Conversations for training, written from trees of replies.

Messages name the message that they answer, so one tree holds many possible
conversations. Self-joins double the stretch of ancestors that each message
knows until all know their root; the best branches of each tree are then walked
back and written as one text each, with marks around the turns and a mask over
what the assistant said.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from stocktake.llm.graph import written

# Strings that chat models read as control tokens.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
FORMATTED = "text string, loss array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Writes turns as ``<|im_start|>role``, a line feed, the text and
    ``<|im_end|>``, and reads them back.

    A control string inside a text gets a backslash after its first character
    (``[INST]`` becomes ``[\\INST]``); if backslashes stand there already, one
    is added. So no text can end its turn or open another, all other texts stay
    as they are, and taking one backslash away restores every text.
    """

    controls: Sequence[str] = CONTROLS
    trained: Sequence[str] = ("assistant",)
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    _plain: re.Pattern = field(init=False, repr=False, compare=False)
    _escaped: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        controls = sorted({*self.controls, self.start, self.end}, key=len, reverse=True)
        for a in controls:
            inside = [a[i:] for i in range(1, len(a))]
            if len(a) < 2 or "\\" in a or any(x.startswith(b) or b.startswith(x) for x in inside for b in controls):
                raise ValueError(f"control string {a!r} is too short, holds a backslash or overlaps with another")
        firsts = {c[0]: "|".join(re.escape(d[1:]) for d in controls if d[0] == c[0]) for c in controls}
        for name, backslashes in (("_plain", r"\\*(?=(?:{}))"), ("_escaped", r"\\(?=\\*(?:{}))")):
            pattern = "|".join(re.escape(first) + backslashes.format(rest) for first, rest in firsts.items())
            object.__setattr__(self, name, re.compile(pattern))

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0], text)

    def write(self, turns: Sequence[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
        """The text of (role, text) turns and the spans, in code points, on
        which a model is trained. Null roles and texts count as empty; line
        feeds and backslashes in a role are written as ``\\n`` and ``\\\\``."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head = f"{self.start}{self.escape((role or '').replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
            body = self.escape(text or "")
            if role in self.trained:
                spans.append((at + len(head), at + len(head) + len(body)))
            parts += [head, body, self.end, "\n"]
            at += len(head) + len(body) + len(self.end) + 1
        return "".join(parts), spans

    def read(self, written: str) -> list[tuple[str, str]]:
        """The turns of a text from ``write``."""
        turns = []
        for turn in written.split(self.start)[1:]:
            role, text = turn.removesuffix("\n").removesuffix(self.end).split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
            turns.append((role, self.unescape(text)))
        return turns


def threads(turns: DataFrame) -> DataFrame:
    """Messages of a table of plain conversations (``conv_id``, ``turn``,
    ``role``, ``text``): each row answers the one before it. Rows of equal or
    null ``turn`` follow by role and text, so repeated rows are turns each."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("node_id"), "role", "text")
    return placed.withColumn("parent_id", F.nullif(F.col("node_id") - 1, F.lit(0))).withColumn("score", F.lit(None).cast("double"))


def _climb(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """What each message knows of its ancestors (see ``best_branches``):
    ``above``, the last known one, and ``total`` and ``depth`` over all known
    ones. First, for each round, the messages that have not found their root
    yet; then all that have."""
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    linked = messages.join(known, ["tree", "parent"], "left")
    made = written(linked.select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("above"), "total", F.lit(1).cast("long").alias("depth")), "branches")
    rounds, settled, before = [made.filter("above IS NOT NULL")], made.filter("above IS NULL"), None
    while (climbing := rounds[-1].count()) not in (0, before):
        before, now = climbing, rounds[-1]
        upper = now.unionByName(settled).select("tree", F.col("node").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"), F.col("depth").alias("higher"))
        joined = now.join(upper, ["tree", "above"])
        made = written(joined.select("tree", "node", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("higher")).alias("depth")), "branches")
        rounds.append(made.filter("above IS NOT NULL"))
        settled = settled.unionByName(made.filter("above IS NULL"))
    return rounds, settled


def best_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each tree by mean score, as one row
    per message on them: ``tree``, ``leaf``, ``place`` (1 is the best), ``score``,
    ``above_leaf`` (how many messages lie between it and the leaf) and ``node``.

    In round ``k`` every message knows what lies up to 2^k answers above it, and
    asks the last of these for the next 2^k: trees of depth ``d`` take log2(d)
    self-joins, whose rows are ids and sums alone, and a message that knows its
    root takes no part any more. The chosen leaves collect their ancestors
    through the same rounds. Equal scores go to the longer path,
    then to the smaller id.
    """
    rounds, settled = _climb(messages)
    answered = rounds[0].select("tree", F.col("above").alias("node")).distinct()
    leaves = settled.join(answered, ["tree", "node"], "left_anti")
    scored = leaves.select("tree", F.col("node").alias("leaf"), (F.col("total") / F.col("depth")).alias("score"), "depth")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "leaf")
    path = scored.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= best)
    path = written(path.withColumns({"node": F.col("leaf"), "above_leaf": F.lit(0).cast("long")}), "paths")
    for k, known in enumerate(rounds[:-1]):
        # Messages with more than 2^k on their way from the root bring one more each.
        climbing = path.filter(F.col("depth") - F.col("above_leaf") > 2**k).join(known.select("tree", "node", "above"), ["tree", "node"])
        reached = climbing.withColumns({"node": F.col("above"), "above_leaf": F.col("above_leaf") + 2**k}).select(path.columns)
        path = written(path.unionByName(reached), "paths")
    return path.drop("depth")


def format_conversations(messages: DataFrame, template: ChatTemplate | None = None, best: int = 1) -> DataFrame:
    """The ``best`` conversations of each tree of replies, one text each.

    ``messages``: ``tree_id``, ``node_id``, ``parent_id`` (the message that it
    answers), ``role``, ``text`` and ``score`` (null counts as 0). Returns
    ``tree_id``, ``leaf_id``, ``place``, ``score``, ``text`` and ``loss`` (spans
    of ``text`` in code points on which to train); see ``ChatTemplate``.

    Messages that answer none, or one that does not exist, begin a conversation.
    Messages in a circle of answers, or below one, have no beginning and are left
    out. Of rows that share an id, the first by role and text is used. Null tree
    ids are one tree, null node ids one message. Other columns are ignored.
    """
    template = template or ChatTemplate()
    # Ids sit in structs, which are equal where the ids are null as well.
    tree, node = F.struct("tree_id").alias("tree"), F.struct("node_id").alias("node")
    parent = F.when(F.col("parent_id").isNotNull(), F.struct(F.col("parent_id").alias("node_id"))).alias("parent")
    score = F.coalesce("score", F.lit(0.0)).cast("double").alias("total")
    links = messages.select(tree, node, parent, score).groupBy("tree", "node").agg(F.min("parent").alias("parent"), F.max("total").alias("total"))
    texts = messages.select(tree, node, "role", "text")
    turns = best_branches(links, best).join(texts, ["tree", "node"])
    turn = F.struct((-F.col("above_leaf")).alias("at"), "role", "text")
    whole = turns.groupBy("tree", "leaf", "place", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for turns in batch.column("turns"):
                first = {t["at"]: (t["role"], t["text"]) for t in reversed(turns.as_py())}
                made.append(template.write([first[at] for at in sorted(first)]))
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield batch.drop_columns(["turns"]).append_column("text", pa.array([t for t, _ in made], pa.string())).append_column("loss", spans)

    named = whole.select("tree.tree_id", F.col("leaf.node_id").alias("leaf_id"), "place", "score", "turns")
    schema = StructType([*named.drop("turns").schema.fields, *StructType.fromDDL(FORMATTED).fields])
    return named.mapInArrow(write, schema)


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per formatted conversation, read back from its text: number and
    digest of the turns, and length and digest of what the mask covers."""
    template = template or ChatTemplate()
    schema = pa.schema([(f.name, pa.int64() if f.dataType == LongType() else pa.string()) for f in StructType.fromDDL(DIGESTS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("tree_id", "text", "loss")), strict=True):
                turns = template.read(text)
                trained = "".join(template.unescape(text[s["start"] : s["end"]]) for s in loss)
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                digests = [sha256(t.encode()).hexdigest() for t in (whole, trained)]
                values = (conv, len(turns), digests[0], len(trained), digests[1], len(text))
                rows.append(dict(zip(schema.names, values, strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    return formatted.select("tree_id", "text", "loss").mapInArrow(read, DIGESTS)
