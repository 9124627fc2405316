"""Documents whose word shingles agree, as connected groups.

Jaccard distance is a metric, which the join uses throughout: a distance to one
document bounds the distances to all others. Documents that cannot have a
partner are set aside first: with a similarity of 0.85, a document shares 85 %
of its own shingles with its partner, hence with the rest of the corpus. The
others fall into regions by their MinHash bands. A region first measures every
document's distance to its hub. Those linked to it need no comparison with each
other. The rest meets all documents of the region in blocks, where pivots split
them into Voronoi cells, joined recursively.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.arrays import U, distinct, mix, positions, running, stretch, texts, words
from stocktake.llm.exchange import Route, answer_shared, ask, batch_of, bucket_count, in_batches, with_answers
from stocktake.llm.graph import components, written

BANDS, ROWS = 30, 4
_SHINGLES = 1
_SEEDS = np.random.default_rng(11).integers(1, 2**64, (2, BANDS * ROWS), dtype=U) | U(1)
_FOUND = "doc_id long, n_shingles long, digest binary, shingles array<long>, bands array<long>"
LEAF = 24


def _sets(table: pa.Table, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    t = texts(table.column("text"))
    out = []
    for lo, hi in t.slices():
        h, begin = words(t, lo, hi, lower=True)
        sums = running(h)
        run = mix(stretch(sums, slice(0, max(0, len(h) - size + 1)), slice(size, None)) + U(size)) if len(h) >= size else h[:0]
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            if b - a >= size:
                out.append(distinct(run[a : b - size + 1])[0])
            elif b > a:
                out.append(mix(stretch(sums, np.array([a]), np.array([b])) + U(b - a)))
            else:
                out.append(h[:0])
    return out


class Batch:
    def __init__(self, table: pa.Table, size: int, buckets: int):
        self.number, self.sets = batch_of(table), _sets(table, size)
        self.all = np.concatenate(self.sets)
        self.keys, self.times = distinct(self.all)
        self.route = Route(self.keys, buckets)


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, U)
    for lo in range(0, len(shingles), 4096):
        part = shingles[lo : lo + 4096, None]
        np.minimum(least, ((part ^ _SEEDS[0]) * _SEEDS[1]).min(axis=0), out=least)
    folded = np.zeros(BANDS, U)
    for row in least.reshape(BANDS, ROWS).T:
        folded = mix(folded * U(3) + row)
    return folded


class Region:
    """Exact join of some documents: ``label`` ends as the smallest document
    number connected with each."""

    def __init__(self, sets: list[np.ndarray], asked: np.ndarray, percent: int):
        flat = np.concatenate(sets)
        self.size = np.array([len(s) for s in sets])
        self.start = np.cumsum(self.size) - self.size
        vocabulary = distinct(flat)[0]
        self.flat = positions(vocabulary, flat)
        self.mark = np.zeros(len(vocabulary), bool)
        self.asked, self.percent, self.reach = asked, percent, 1 - percent / 100
        self.label = np.arange(len(sets))

    def common(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.flat[self.start[one] : self.start[one] + self.size[one]]
        self.mark[own] = True
        width = self.size[others]
        ends = np.cumsum(width)
        at = np.repeat(self.start[others] - ends + width, width) + np.arange(ends[-1])
        out = np.add.reduceat(self.mark[self.flat[at]], ends - width, dtype=np.int64)
        self.mark[own] = False
        return out

    def distance(self, one: int, others: np.ndarray) -> np.ndarray:
        both = self.common(one, others)
        return 1 - both / (self.size[one] + self.size[others] - both)

    def join(self, members: np.ndarray) -> None:
        """Split by pivots while that makes cells smaller. A document belongs
        to the cell of its nearest pivot, and to every cell whose pivot is at
        most twice the join's reach further away: by the triangle inequality
        two linked documents then share the cell nearest to either."""
        if len(members) > LEAF:
            pivots = members[np.linspace(0, len(members) - 1, 8).astype(int)]
            apart = np.stack([self.distance(p, members) for p in pivots])
            cells = apart <= apart.min(axis=0) + 2 * self.reach + 1e-9
            if cells.sum() < 2 * len(members):
                for cell in {c.tobytes(): c for c in cells}.values():
                    if cell.any():
                        self.join(members[cell])
                return
        self.compare(members)

    def compare(self, members: np.ndarray) -> None:
        from_first = self.distance(members[0], members)
        for i, one in enumerate(members):
            close = np.abs(from_first - from_first[i]) <= self.reach + 1e-9
            wanted = close & (self.label[members] != self.label[one]) & (self.asked[members] | self.asked[one])
            wanted[: i + 1] = False
            others = members[wanted]
            if len(others):
                both = self.common(one, others)
                linked = 100 * both >= self.percent * (self.size[one] + self.size[others] - both)
                for label in set(self.label[others[linked]].tolist()) - {self.label[one]}:
                    low, high = sorted((label, self.label[one]))
                    self.label[self.label == high] = low


def _join_blocks(percent: int, table: pa.Table) -> pa.Table:
    """Links of a block of documents that are not linked to their hub."""
    order = np.argsort(np.asarray(table.column("doc").combine_chunks()), kind="stable")
    doc = np.asarray(table.column("doc").combine_chunks(), np.int64)[order]
    flat = np.asarray(table.column("shingles").combine_chunks().flatten(), np.int64).view(U)
    width = np.asarray(table.column("n").combine_chunks(), np.int64)
    sets = np.split(flat, np.cumsum(width)[:-1])
    asked = np.asarray(table.column("asked").combine_chunks().cast(pa.int8()), bool)[order]
    region = Region([sets[i] for i in order], asked, percent)
    region.join(np.arange(len(doc)))
    moved = region.label != np.arange(len(doc))
    return pa.table([pa.array(doc[moved]), pa.array(doc[region.label[moved]])], names=["a", "b"])


def _linked(both: Column, one: Column, other: Column, percent: int) -> Column:
    return both * 100 >= (one + other - both) * percent


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect exactly the linked documents of ``sets`` (doc, n,
    shingles, bands), whose sets differ from each other."""
    bands = sets.select("doc", F.posexplode("bands").alias("band", "value"))
    hubs = bands.groupBy("band", "value").agg(F.min("doc").alias("hub"), F.count("*").alias("docs")).filter("docs > 1")
    near = bands.join(hubs, ["band", "value"]).select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    region = components(near)
    placed = sets.drop("bands").join(region.unionAll(region.select("root", "root").distinct()), sets["doc"] == F.col("node")).drop("node")
    hub = placed.filter("doc = root").select("root", F.col("n").alias("hub_n"), F.col("shingles").alias("hub_shingles"))
    both = F.size(F.array_intersect("shingles", "hub_shingles"))
    measured = written(placed.join(hub, "root").select("doc", "n", "shingles", "root", _linked(both, F.col("n"), F.col("hub_n"), percent).alias("near")), "regions")
    sizes = measured.groupBy("root").agg(F.count_if(~F.col("near")).alias("far"), F.count("*").alias("docs")).filter("far > 0")

    def block(count: str, of: int) -> Column:
        return F.ceil(F.col(count) / of).cast("int")

    def any_of(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks - 1))

    # Every far document meets every document of its region: far ones in
    # blocks of 256, all in blocks of 512. A far document is in both.
    open_ = measured.join(sizes, "root").withColumns({"rows": block("far", 256), "columns": block("docs", 512), "h": F.abs(F.xxhash64("doc") % 1000003)})
    across = open_.select("root", (F.col("h") % F.col("columns")).alias("column"), any_of(F.col("rows")).alias("row"), "doc", "n", "shingles", F.lit(False).alias("asked"))
    down = open_.filter(~F.col("near")).select("root", any_of(F.col("columns")).alias("column"), (F.col("h") % F.col("rows")).alias("row"), "doc", "n", "shingles", F.lit(True).alias("asked"))
    joined = across.unionByName(down).groupBy("root", "column", "row").applyInArrow(lambda table: _join_blocks(percent, table), "a long, b long")
    return joined.unionAll(measured.filter("near AND doc != root").select("doc", "root"))


def shingle_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Words are separated by space, tab, line feed, vertical tab, form feed or
    return; A to Z count as lower case. A document's set holds its distinct
    runs of ``words`` words; a shorter text is one shingle as a whole, and an
    empty or null one has none and no links. Two documents link when their
    intersection is at least ``percent`` of their union.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. Equal sets are
    compared once. A row without an id gets no component. Other columns are
    ignored. Sets are compared exactly, as 64-bit hashes. Two documents of
    similarity 0.85 meet in a region but for a chance of 3e-10, of 0.8 but for
    3e-7.
    """
    batched, buckets = in_batches(docs), bucket_count(docs)

    def ask_shingles(table: pa.Table) -> pa.Table:
        b = Batch(table, words, buckets)
        return b.route.ask(b.number, _SHINGLES, b.keys.astype(np.uint32))

    def describe(table: pa.Table, known: pa.Table) -> pa.Table:
        b = Batch(table, words, buckets)
        again = b.route.marked(known, _SHINGLES) | (b.times > 1)
        again = again[positions(b.keys, b.all)]
        ends = np.cumsum([len(s) for s in b.sets])
        digest, kept, bands = [], [], []
        for s, end in zip(b.sets, ends, strict=True):
            alike = len(s) > 0 and 100 * np.count_nonzero(again[end - len(s) : end]) >= percent * len(s)
            digest.append(np.array([mix(s * U(5)).sum(), mix(s ^ U(77)).sum()], U).tobytes() if alike else None)
            kept.append(s.view(np.int64) if alike else None)
            bands.append(_bands(s).view(np.int64) if alike else None)
        return pa.table(
            [table.column("doc_id").combine_chunks(), pa.array([len(s) for s in b.sets], pa.int64()), pa.array(digest, pa.binary()), pa.array(kept, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "shingles", "bands"],
        )

    found = written(with_answers(batched, ask(batched, ask_shingles, answer_shared), describe, _FOUND), "shingles")
    alike = found.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = alike.groupBy("digest").agg(F.min("doc_id").alias("doc"))
    one = alike.join(classes.withColumnRenamed("digest", "_digest"), (F.col("doc_id") == F.col("doc")) & (F.col("digest") == F.col("_digest")))
    sets = written(one.dropDuplicates(["digest"]).select("doc", F.col("n_shingles").alias("n"), "shingles", "bands"), "sets")
    # Rows that share an id are linked by it: an id has one component.
    same_id = alike.join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    roots = components(_links(sets, percent).unionAll(same_id))
    return found.join(roots, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
