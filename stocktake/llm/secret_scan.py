"""Secrets in texts: known forms, and strings that look random."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.columns import bound, by_hash

# Known forms, in the order that spans with one start are listed in.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LEAST_VALUE = 6
RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
LEAST_RANDOM = 20
# Letters and digits between separators, with the padding that ends base 64.
PART = "[A-Za-z0-9]+(?:={1,2}(?![A-Za-z0-9=]))?"
MIXED = "[0-9][A-Za-z]|[A-Za-z][0-9]"  # dates beside words have no such pair
DROP = 4.0  # how far a sum of ratios may fall before the random stretch has ended
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPANS = "array<struct<start:int,rank:int,end:int>>"
_MATCHES = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256


def matches(text: Column, pattern: str, value: int = 0) -> Column:
    """The leftmost matches of ``pattern`` that do not overlap, as (start, end,
    value) with positions in characters and ``value`` the text of that group.

    The texts between the matches and the matches themselves, taken in turn,
    give the positions. Appending copies a list, so matches are gathered a
    block at a time: the work stays in proportion to the text.
    """
    regex = F.lit(pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("width"),
        F.regexp_extract_all(text, regex, F.lit(value)).alias("value"),
    )

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["width"]
        found = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["found"], found).alias("found"))

    def gather(whole: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            nothing = F.struct(done["at"].alias("at"), F.array().cast(_MATCHES).alias("found"))
            part = F.aggregate(F.slice(whole, first, F.lit(BLOCK)), nothing, step)
            return bound(part, lambda p: F.struct(p["at"].alias("at"), F.array_append(done["found"], p["found"]).alias("found")))

        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MATCHES}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), nothing, block, lambda done: F.flatten(done["found"]))

    # The text behind the last match ends the list without a match of its own.
    found = bound(pieces, lambda p: gather(F.slice(p, F.lit(1), F.size(p) - 1)))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_MATCHES))


def _spans(found: Column, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))


def _pairs(token: Column) -> Column:
    """Numbers of the pairs of neighbouring characters; 0 stands for characters
    outside the alphabet."""
    numbers = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    side = len(ALPHABET) + 1
    return bound(numbers, lambda n: F.transform(F.slice(n, F.lit(2), F.size(n)), lambda c, i: F.get(n, i) * side + c))


def fit_characters(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters under two first-order
    Markov models, random strings against ordinary identifiers.

    ``labelled`` has ``token`` and ``secret`` (boolean); null and one-letter
    tokens add nothing. The result has one number per pair of the alphabet
    (4,624), whatever the size of the sample.
    """
    side = len(ALPHABET) + 1
    counts = (
        labelled.filter(F.length("token") > 1)
        .select("secret", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("secret", "pair")
        .count()
        .collect()
    )
    pairs = {(bool(r["secret"]), r["pair"]): r["count"] for r in counts}
    first = {(kind, a): sum(pairs.get((kind, a * side + b), 0) for b in range(side)) for kind in (True, False) for a in range(side)}
    smooth = 0.5

    def chance(kind: bool, pair: int) -> float:
        return (pairs.get((kind, pair), 0) + smooth) / (first[kind, pair // side] + smooth * side)

    return [round(math.log(chance(True, p) / chance(False, p)), 4) for p in range(side * side)]


def random_stretches(token: Column, at: Column, model: list[float], threshold: float, known: Column) -> Column:
    """Spans (start, rank, end) of the stretches of ``token``, which starts at
    ``at`` in its text, that look random.

    A token may join a secret to a path or a name, whose words would hide it in
    a mean of the whole. So the log-likelihood ratios are summed by part, from
    separator to separator. A stretch begins where the sum rises above 0 and
    ends at its highest, once the sum has fallen to 0 or by ``DROP``: short
    parts of a base 64 string do not end it, ordinary words do. Parts that a
    ``known`` span overlaps belong to none.
    """
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    nothing = F.lit(0.0)

    def state(start: Column, end: Column, pairs: Column, ratio: Column, mixed: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), pairs.alias("pairs"), ratio.alias("ratio"), mixed.alias("mixed"))

    def weigh(part: Column) -> Column:
        total = F.aggregate(_pairs(part["value"]), nothing, lambda s, pair: s + F.get(table, pair))
        taken = F.exists(known, lambda k: (k["start"] < at + part["end"]) & (at + part["start"] < k["end"]))
        return state(part["start"], part["end"], part["end"] - part["start"] - 1, F.when(taken, F.lit(-math.inf)).otherwise(total), part["value"].rlike(MIXED))

    stretch = "struct<start:int,end:int,pairs:int,ratio:double,mixed:boolean>"
    zero, no = F.lit(0), F.lit(False)
    parts = F.concat(F.transform(matches(token, PART), weigh), F.array(state(zero, zero, zero, F.lit(-math.inf), no)))
    none = state(zero, zero, zero, nothing, no)
    begin = F.struct(F.array().cast(f"array<{stretch}>").alias("found"), none.alias("best"), none.alias("now"))

    def step(done: Column, part: Column) -> Column:
        now, best = done["now"], done["best"]
        total = now["ratio"] + part["ratio"]
        over = (total <= 0) | (total < best["ratio"] - DROP)
        inside = now["ratio"] > 0
        longer = state(F.when(inside, now["start"]).otherwise(part["start"]), part["end"], now["pairs"] + part["pairs"], total, (inside & now["mixed"]) | part["mixed"])
        return F.struct(
            F.when(over & (best["ratio"] > 0), F.array_append(done["found"], best)).otherwise(done["found"]).alias("found"),
            F.when(over, none).when(total > best["ratio"], longer).otherwise(best).alias("best"),
            F.when(over, none).otherwise(longer).alias("now"),
        )

    def wanted(s: Column) -> Column:
        return (s["end"] - s["start"] >= LEAST_RANDOM) & (s["ratio"] >= s["pairs"] * threshold) & s["mixed"]

    found = F.filter(F.aggregate(parts, begin, step, lambda done: done["found"]), wanted)
    return F.transform(found, lambda s: F.struct((at + s["start"]).alias("start"), F.lit(len(KNOWN)).alias("rank"), (at + s["end"]).alias("end")))


def training_tokens(docs: DataFrame, rows: int = 500) -> DataFrame:
    """Labelled tokens from ``rows`` documents, those with the smallest
    hash of their id: words of six letters and more are ordinary; digests
    of the ids, written in hexadecimal and in base 64, are random."""
    sample = by_hash(docs.select("doc_id", "text"), rows)
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    random = sample.select(F.explode(F.array(digest, F.base64(F.unhex(digest)), F.base64(F.unhex(F.reverse(digest))))).alias("token"), F.lit(True).alias("secret"))
    ordinary = sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{6,}"), F.lit(0))).alias("token"), F.lit(False).alias("secret"))
    return random.unionAll(ordinary)


def find_secrets(docs: DataFrame, model: list[float], threshold: float = 1.0) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (start, kind, end), by start
    and then by kind.

    Kinds are ``assign`` (a value of six or more characters given to a
    password, secret, token or key), ``access`` (access key ids), ``hex`` (24
    or more hexadecimal digits) and ``random``: stretches of 20 or more
    characters, letters next to digits among them, whose mean log-likelihood ratio
    under ``model`` reaches ``threshold`` and that no known form overlaps. They
    reach from separator to separator, see ``random_stretches``.
    Positions count characters; ends are exclusive. A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    values = F.filter(matches(text, KNOWN["assign"], 2), lambda m: F.length(m["value"]) >= LEAST_VALUE)
    known = [_spans(values if kind == "assign" else matches(text, pattern), i) for i, (kind, pattern) in enumerate(KNOWN.items())]
    names = F.array(*[F.lit(k) for k in (*KNOWN, RANDOM)])

    def new(token: Column) -> Column:
        near = F.filter("_known", lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"]))
        found = bound(near, lambda known: random_stretches(token["value"], token["start"], model, threshold, known))
        return F.when(token["value"].rlike(MIXED), found).otherwise(F.array().cast(_SPANS))

    return (
        docs.withColumn("_known", F.concat(*known))
        .withColumn("_new", F.flatten(F.transform(matches(text, CANDIDATE), new)))
        .withColumn(
            "secrets",
            F.transform(F.array_sort(F.concat("_known", "_new")), lambda s: F.struct(s["start"], F.get(names, s["rank"]).alias("kind"), s["end"])),
        )
        .drop("_known", "_new")
    )


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``secrets`` replaced by ``mark``."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, span: Column) -> Column:
        kept = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        out = F.when(span["start"] >= done["at"], F.array_append(done["out"], kept)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    cut = F.aggregate(secrets, begin, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)


def span_digests(found: DataFrame) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and
    all spans as ``kind:start:end``, joined by commas."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def many(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *[many(k) for k in KNOWN], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
