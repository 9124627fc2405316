"""Search of vectors: exact top-k by branch and bound, and nearest neighbours
through multi-index hashing.

Both searches hold every query against every shard of the vectors. Vectors are
hashed into shards and queries into blocks; a task gets one shard and one
block, and returns the best few of the shard for each query. Only these are
shuffled to find the best of all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_SHARD = 4096
PER_BLOCK = 16384
_EXACT = 2.0**53


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows that have an id and a vector of
    finite components. Rows that repeat an id count once, with the smallest
    of their vectors."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return named.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(table.column("id").combine_chunks(), np.int64)
    flat = table.column("vector").combine_chunks().flatten()
    return ids, np.asarray(flat, np.float64).reshape(len(ids), -1) if len(ids) else np.zeros((0, 0))


def search_cells(
    vectors: DataFrame, queries: Column, find: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[int, np.ndarray, np.ndarray]]], k: int, score: str
) -> DataFrame:
    """Best ``k`` rows of ``vectors`` for each of its rows where ``queries``
    holds. ``find`` gets query ids and vectors and a shard's ids and vectors,
    and gives for each query ids and scores from that shard. Vectors are
    compared with others of the same length only."""
    asked = vectors.filter(queries)
    shards = vectors.count() // PER_SHARD + 1
    blocks = asked.count() // PER_BLOCK + 1
    size = F.size("vector").alias("size")
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    part = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    left = vectors.select(size, own.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
    right = asked.select(size, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), part.alias("block"), "id", "vector")
    kind = pa.int64() if score == "long" else pa.float64()

    def cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, data = _matrix(shard)
        query_ids, wanted = _matrix(block)
        found = find(query_ids, wanted, ids, data) if len(ids) and len(query_ids) else []
        empty = np.zeros(0, np.int64)
        return pa.table(
            [
                pa.array(np.concatenate([empty, *(np.full(len(i), q) for q, i, _ in found)]), pa.int64()),
                pa.array(np.concatenate([empty, *(i for _, i, _ in found)]), pa.int64()),
                pa.array(np.concatenate([empty.astype(kind.to_pandas_dtype()), *(s for _, _, s in found)]), kind),
            ],
            names=["query_id", "vec_id", "score"],
        )

    cells = left.groupBy("size", "shard", "block").cogroup(right.groupBy("size", "shard", "block")).applyInArrow(cell, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return cells.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores, ties to smaller ids."""
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def branch_and_bound(k: int, block: int = 16, together: int = 256) -> Callable:
    """Exact search by inner product over whole numbers.

    The shard is kept column by column. Products are summed a block of
    dimensions at a time, heaviest dimensions first. After a block, the rest
    of a product lies within the norms of what is left of both vectors; a
    vector whose highest possible product is below the k-th highest certain
    one is dropped, and the next block reads the survivors only.
    """

    def find(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        limit = np.abs(data).max(initial=0) * np.abs(queries).max(initial=0) * max(1, data.shape[1])
        if limit >= _EXACT:
            return _find_large(query_ids, queries, ids, data, k)
        order = np.argsort(-(data**2).sum(axis=0), kind="stable")
        columns, queries = np.ascontiguousarray(data[:, order].T), queries[:, order]
        edges = [0, *range(block, len(columns), block), len(columns)]
        left = [np.sqrt((columns[e:] ** 2).sum(axis=0)) for e in edges[1:]]
        ahead = [np.sqrt((queries[:, e:] ** 2).sum(axis=1)) for e in edges[1:]]
        out = []
        for lo in range(0, len(queries), together):
            first = queries[lo : lo + together, : edges[1]] @ columns[: edges[1]]
            for i, partial in enumerate(first, start=lo):
                alive = np.flatnonzero(ids != query_ids[i])
                partial = partial[alive]
                for j in range(1, len(edges)):
                    if len(alive) > k and j < len(edges) - 1:
                        slack = left[j - 1][alive] * ahead[j - 1][i] * (1 + 1e-9) + 1e-6
                        certain = partial - slack
                        keep = partial + slack >= np.partition(certain, len(certain) - k)[len(certain) - k]
                        alive, partial = alive[keep], partial[keep]
                    if j < len(edges) - 1:
                        rows = slice(edges[j], edges[j + 1])
                        partial = partial + queries[i, rows] @ columns[rows][:, alive]
                best = _top(ids[alive], partial, k)
                out.append((query_ids[i], ids[alive[best]], partial[best].astype(np.int64)))
        return out

    return find


def _find_large(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For products that doubles cannot hold exactly: Python integers."""
    whole = np.array([[int(x) for x in row] for row in data], object)
    ends = np.iinfo(np.int64)
    out = []
    for q, row in zip(query_ids, queries, strict=True):
        products = whole @ np.array([int(x) for x in row], object)
        best = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-products[i], ids[i]))[:k]
        out.append((q, ids[best].astype(np.int64), np.array([min(max(products[i], ends.min), ends.max) for i in best], np.int64)))
    return out


def exact_topk(vectors: DataFrame, every: int, k: int, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row whose id is divisible by ``every``: the ``k`` other rows
    with the highest inner product of the vectors, scaled by ``scale`` and
    rounded down to whole numbers.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id, and fewer rows come back where there are fewer. Rows
    without an id or with a null, NaN or infinite component take no part, rows
    that repeat an id count once, and scores outside the range of long are
    held at its ends. Other columns are ignored.
    """
    whole = usable(vectors, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_cells(whole, F.col("id") % every == 0, branch_and_bound(k), k, "long")


def learn_codes(sample: np.ndarray, rotations: int = 4, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """Rotations under which the signs of the vectors lose least: each starts
    at random and is turned, in rounds, towards the corners nearest to the
    rotated sample. Columns give one bit each."""
    rng = np.random.default_rng(seed)
    d = sample.shape[1]
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    out = []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(d, d)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(unit.T @ np.sign(unit @ turn))
            turn = u @ v
        out.append(turn)
    return np.hstack(out)


def codes(data: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Binary codes, one byte per substring of eight bits."""
    return np.packbits(data @ planes > 0, axis=1)


_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_radius(sample: np.ndarray, planes: np.ndarray, k: int, share: float = 0.97, queries: int = 200) -> int:
    """Hamming radius that holds ``share`` of the true neighbours in the
    sample. In a larger table neighbours are nearer, so it holds more there."""
    code, few = codes(sample, planes), sample[:queries]
    scores = few @ sample.T
    scores[np.arange(len(few)), np.arange(len(few))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    apart = np.bitwise_count(code[: len(few), None] ^ code[near]).sum(axis=2)
    return int(np.quantile(apart, share)) + 1 if apart.size else 0


def multi_index(planes: np.ndarray, radius: int, k: int) -> Callable:
    """Search through an index on every substring of the codes.

    Two codes within ``radius`` have a substring within ``radius`` divided by
    the number of substrings. So the values that near to the query's, looked
    up in every index, bring back each code within the radius. Those left
    after counting all bits are ranked by inner product. A query with fewer
    than ``k`` codes in reach widens its radius to the k-th nearest code.
    """

    def find(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        stored, asked = codes(data, planes), codes(queries, planes)
        parts = stored.shape[1]
        index = []
        for j in range(parts):
            order = np.argsort(stored[:, j], kind="stable")
            index.append((order, np.searchsorted(stored[order, j], np.arange(257))))
        near = _APART <= radius // parts
        out = []
        for i, code in enumerate(asked):
            seen = np.zeros(len(ids), bool)
            for j, (order, begin) in enumerate(index):
                probes = np.repeat(near[code[j]], np.diff(begin))
                seen[order[probes]] = True
            seen &= ids != query_ids[i]
            found = np.flatnonzero(seen)
            found = found[np.bitwise_count(stored[found] ^ code).sum(axis=1) <= radius]
            if len(found) < k:
                others = np.flatnonzero(ids != query_ids[i])
                apart = np.bitwise_count(stored[others] ^ code).sum(axis=1)
                found = others[np.lexsort((ids[others], apart))[:k]]
            scores = (data[found] * queries[i]).sum(axis=1)
            best = _top(ids[found], scores, k)
            out.append((query_ids[i], ids[found[best]], scores[best]))
        return out

    return find


def nearest_vectors(
    vectors: DataFrame, every: int, k: int, sample_rows: int = 5000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row whose id is divisible by ``every``: about the ``k`` other
    rows with the largest inner product, nearest first.

    Codes and radius are learned from at most ``sample_rows`` vectors, those
    with the smallest hash of their id; every row is indexed. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact product
    in double precision; ties go to the smaller id. Rows without an id, with a
    zero vector or with a null, NaN or infinite component take no part, and
    rows that repeat an id count once. Vectors are compared with others of the
    same length; the commonest length of the sample decides which are
    searched by code, others are ranked directly. Other columns are ignored.
    """
    some = usable(vectors, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    rows = [r["vector"] for r in some.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()]
    widths = [len(r) for r in rows]
    width = max(set(widths), key=lambda w: (widths.count(w), w), default=0)
    sample = np.array([r for r in rows if len(r) == width], float).reshape(widths.count(width), width)
    planes = learn_codes(sample) if len(sample) else np.zeros((width, 8))
    coded = multi_index(planes, learn_radius(sample, planes, k) if len(sample) else 0, k)

    def find(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        if data.shape[1] == width:
            return coded(query_ids, queries, ids, data)
        out = []
        for q, row in zip(query_ids, queries, strict=True):
            others = np.flatnonzero(ids != q)
            scores = (data[others] * row).sum(axis=1)
            best = _top(ids[others], scores, k)
            out.append((q, ids[others[best]], scores[best]))
        return out

    return search_cells(some, F.col("id") % every == 0, find, k, "double")
