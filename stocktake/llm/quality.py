"""Quality of documents by co-training.

Two classifiers look at different sides of a document: one at its content
(words without case and punctuation, and three-byte strings), one at its metadata (source, language, length
and proportions of the page). Each starts from the labelled documents. In every
round each passes the labels that it is surest of, for documents without one, to
the other. Every feature weighs in by its own evidence, so that a few abusive
words count in a long and otherwise ordinary text. At the end both are calibrated on labelled documents that they did
not see, and their calibrated scores are added up.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.arrays import Texts, U, mix, texts, words

WORDS, THREES, META = 1 << 18, 1 << 15, 256
CONTENT = WORDS + THREES
# Letters in lower case; bytes above 127 belong to letters too; all else is a space.
_LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint8)
LEAST = 0.35  # chance of being good from which a document is kept
_FEATURES = "doc_id long, content binary, meta binary, good boolean"


def _hashed(*names: str | None) -> int:
    h = 7
    for name in names:
        for b in (name if name is not None else "\0").encode():
            h = (h * 1000003 + b) % (1 << 61)
    return h % (META - 64)


def features(table: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the features present in each document: of its content, and
    of its metadata."""
    t = texts(table.column("text"))
    names = table.schema.names
    source = table.column("source").to_pylist() if "source" in names else [None] * len(t)
    lang = table.column("lang").to_pylist() if "lang" in names else [None] * len(t)
    letters = Texts(_LETTERS[t.buf], t.start, t.end)
    for lo, hi in t.slices():
        h, begin = words(letters, lo, hi)
        for i, a, b in zip(range(lo, hi), begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            x, w = t.of(i), np.sort(h[a:b])
            y = x.astype(U)
            three = mix((y[:-2] << U(16)) | (y[1:-1] << U(8)) | y[2:]) if len(x) > 2 else y[:0]
            seen = np.unique(np.concatenate([w % U(WORDS), three % U(THREES) + U(WORDS)]))
            n = max(1, len(x))
            kinds = [
                np.count_nonzero((x >= 65) & (x <= 90)) / n,
                np.count_nonzero(((x > 32) & (x < 48)) | ((x > 57) & (x < 65)) | ((x > 90) & (x < 97)) | ((x > 122) & (x < 127))) / n,
                (1 + np.count_nonzero(w[1:] != w[:-1])) / max(1, len(w)),
                len(w) / n,
            ]
            steps = [min(15, int(16 * s)) + 16 * k + META - 64 for k, s in enumerate((*(min(1.0, 4 * v) for v in kinds[:2]), kinds[2], min(1.0, 3 * kinds[3])))]
            meta = [_hashed(source[i]), _hashed("lang", lang[i]), _hashed("size", str(int(math.log2(n)))), *steps]
            yield seen.astype(np.uint32), np.array(sorted(set(meta)), np.uint32)


@dataclass
class Rows:
    """Sparse rows: which features are present in each document."""

    flat: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray]) -> Rows:
        return Rows(np.concatenate([*rows, np.zeros(0, np.uint32)]).astype(np.int64), np.array([len(r) for r in rows], np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(weights[self.flat]))
        ends = np.cumsum(self.size)
        return total[ends] - total[ends - self.size]

    def where(self, chosen: np.ndarray) -> Rows:
        return Rows(self.flat[np.repeat(chosen, self.size)], self.size[chosen])


@dataclass
class Linear:
    """A logistic classifier over present features."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0

    def margin(self, rows: Rows) -> np.ndarray:
        return self.slope * rows.sums(self.weights) + self.bias


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def evidence(rows: Rows, good: np.ndarray, width: int, least: float = 5.0) -> np.ndarray:
    """How much likelier each feature is in good documents than in others, as a
    logarithm; 0 where the shares differ by fewer than ``least`` standard errors.
    With few documents not even a feature that separates them reaches that; then
    nine tenths of what such a feature reaches are enough."""
    is_good = np.repeat(good, rows.size)
    n = np.array([max(1, good.sum()), max(1, (~good).sum())])
    least = min(least, 0.9 / math.sqrt((1 / n).sum() * n.prod()) * n.sum())
    count = np.stack([np.bincount(rows.flat[is_good], minlength=width), np.bincount(rows.flat[~is_good], minlength=width)])
    share = count / n[:, None]
    both = count.sum(0) / n.sum()
    error = np.sqrt(both * (1 - both) * (1 / n).sum())
    ratio = np.log((count[0] + n[0] / n.sum()) / (n[0] + 1)) - np.log((count[1] + n[1] / n.sum()) / (n[1] + 1))
    return np.where((error > 0) & (np.abs(share[0] - share[1]) >= least * error), ratio, 0.0)


def fit(rows: Rows, good: np.ndarray, width: int, rounds: int = 200, ridge: float = 0.1) -> Linear:
    """Logistic regression on features scaled by their evidence, by gradient
    steps scaled per feature. Both classes weigh the same."""
    scale = evidence(rows, good, width)
    used = np.flatnonzero(scale)
    place = np.full(width, -1)
    place[used] = np.arange(len(used))
    live = scale[rows.flat] != 0
    flat, doc, by = place[rows.flat[live]], np.repeat(np.arange(len(good)), rows.size)[live], scale[rows.flat[live]]
    weights, bias, seen, seen_bias = np.full(len(used), 0.1), 0.0, np.full(len(used), 1e-8), 1e-8
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    for _ in range(rounds):
        error = (_chance(np.bincount(doc, weights[flat] * by, len(good)) + bias) - good) * share
        slope = np.bincount(flat, error[doc] * by, len(used)) + ridge * weights / max(1, len(used))
        seen += slope**2
        weights -= 0.1 * slope / np.sqrt(seen)
        seen_bias += error.sum() ** 2
        bias -= 0.1 * error.sum() / math.sqrt(seen_bias)
    scale[used] *= weights
    return Linear(scale, bias)


def calibrate(model: Linear, rows: Rows, good: np.ndarray) -> Linear:
    """Scale a classifier so that its chances hold on documents it has not seen."""
    margin, slope, bias = model.margin(rows), 1.0, 0.0
    for _ in range(50):
        p = _chance(slope * margin + bias)
        w, e = p * (1 - p) + 1e-6, p - good
        a, b, c = (w * margin**2).sum() + 1e-2, (w * margin).sum(), w.sum() + 1e-2
        g, k = (e * margin).sum() + 1e-2 * (slope - 1), e.sum()
        det = a * c - b * b
        slope, bias = slope - np.clip((c * g - b * k) / det, -1, 1), bias - np.clip((a * k - b * g) / det, -3, 3)
    slope = max(0.0, slope)
    return Linear(model.weights, slope * model.bias + bias, slope)


def co_train(content: Rows, meta: Rows, good: np.ndarray, labelled: np.ndarray, rounds: int = 3, passed: float = 0.1) -> tuple[Linear, Linear]:
    """Train both classifiers. A quarter of the labelled documents is kept for
    calibration. Per round each passes on the surest ``passed`` share of the
    documents without label, as many of each class as it finds, but none that
    the other takes for the opposite: metadata cannot see abuse in a text, and
    would teach the other classifier to overlook it. Where the labels are too
    few for both parts to hold both classes, all serve for both."""
    held = labelled & (np.cumsum(labelled) % 4 == 0)
    trained = labelled & ~held
    if min(len(np.unique(good[part])) for part in (held, trained)) < 2:
        held = trained = labelled
    views, widths = (content, meta), (CONTENT, META)
    known = [trained, trained]
    label = [good.copy(), good.copy()]
    models: list[Linear] = []
    for step in range(rounds + 1):
        models = [fit(v.where(k), y[k], width) for v, k, y, width in zip(views, known, label, widths, strict=True)]
        if step == rounds:
            break
        margins = [calibrate(m, v.where(held), good[held]).margin(v) for m, v in zip(models, views, strict=True)]
        agree = margins[0] * margins[1] > 0
        for mine, other in ((0, 1), (1, 0)):
            margin = margins[mine]
            free = np.flatnonzero(~labelled & ~known[other] & agree & (np.abs(margin) > math.log(19)))
            sure = free[np.argsort(-np.abs(margin[free]), kind="stable")][: int(passed * len(good))]
            known[other] = known[other].copy()
            known[other][sure] = True
            label[other][sure] = margin[sure] > 0
    return tuple(calibrate(m, v.where(held), good[held]) for m, v in zip(models, views, strict=True))


def _columns(docs: DataFrame) -> list[str]:
    return [c for c in ("doc_id", "text", "source", "lang") if c in docs.columns]


def _scorer(docs: DataFrame, labels: DataFrame, sample_rows: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Fit the classifiers. The result gives the content, metadata and quality
    scores of a batch of documents, one row of numbers each."""
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg((F.min(F.col("quality") - F.coalesce("toxic", F.lit(0))) > 0).alias("good"))
    ids = docs.filter("doc_id IS NOT NULL").select("doc_id").distinct().join(known, "doc_id", "left")
    parts = [ids.filter(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for kind in ("good IS NOT NULL", "good IS NULL")]
    some = docs.select(_columns(docs)).join(F.broadcast(parts[0].unionAll(parts[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(features(batch))
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array([f[k].tobytes() for f in found], pa.binary()) for k in (0, 1)), batch.column("good")], names=["doc_id", "content", "meta", "good"]
            )

    # Rows that share an id count once, however many there are.
    first = F.min(F.struct("content", "meta", "good")).alias("first")
    rows = some.mapInArrow(describe, _FEATURES).groupBy("doc_id").agg(first).select("doc_id", "first.*").orderBy("doc_id").collect()
    labelled = np.array([r["good"] is not None for r in rows], bool)
    good = np.array([bool(r["good"]) for r in rows], bool)
    if len(np.unique(good[labelled])) < 2:
        models = None
    else:
        content, meta = (Rows.of([np.frombuffer(r[c], np.uint32) for r in rows]) for c in ("content", "meta"))
        models = co_train(content, meta, good, labelled)
        # Both margins hold the odds of the labelled documents; they count once.
        odds = math.log((good[labelled].sum() + 1) / ((~good[labelled]).sum() + 1))

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        margins = np.zeros((3, batch.num_rows))
        if models and batch.num_rows:
            found = list(features(batch))
            for k, model in enumerate(models):
                margins[k] = model.margin(Rows.of([f[k] for f in found]))
            margins[2] = margins[0] + margins[1] - odds
        return _chance(margins)

    return scores


def score_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500, least: float = LEAST) -> DataFrame:
    """Add ``content_score``, ``meta_score``, ``quality_score`` (chances that
    the document is good) and ``keep`` (whether the last reaches ``least``) to
    the ids of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``: good documents have
    quality 1 and are not toxic. The classifiers are fitted on at most
    ``sample_rows`` labelled documents and as many others, those with the
    smallest hash of their id; every document is scored. Labels that are null
    count as missing. Without labels of both classes every score is 0.5. A null
    text is empty; ``source`` and ``lang`` may be null or absent.
    Returns one row per row of ``docs``.
    """
    columns = _columns(docs)
    scores = _scorer(docs, labels, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(s) for s in scores(batch))], names=["doc_id", "content_score", "meta_score", "quality_score"])

    scored = docs.select(columns).mapInArrow(score, "doc_id long, content_score double, meta_score double, quality_score double")
    return scored.withColumn("keep", F.col("quality_score") >= least)


def good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500, least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` keeps, with all their
    columns. Each row is judged by itself, so ids may be null or repeated."""
    scores = _scorer(docs, labels, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch)[2] >= least))

    return docs.mapInArrow(keep, docs.schema)
