"""Licence notices in texts, found by MinHash and verified by containment."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.columns import bound

# Names that notices call a licence by. Versions written 2.0 and 2 differ.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2", "Apache License 2.0", "Apache License v2", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT Licence", "MIT/Expat License"],
    "ISC": ["ISC License", "ISC Licence"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License"],
    "GPL-2.0": [f"{name} {version}" for name in ("GNU General Public License", "GNU GPL", "GPL") for version in ("version 2", "v2", "v2.0", "2.0")],
    "GPL-3.0": [f"{name} {version}" for name in ("GNU General Public License", "GNU GPL", "GPL") for version in ("version 3", "v3", "v3.0", "3.0")],
    "LGPL-2.1": [f"{name} {version}" for name in ("GNU Lesser General Public License", "GNU LGPL", "LGPL") for version in ("version 2.1", "v2.1", "2.1")],
    "LGPL-3.0": [f"{name} {version}" for name in ("GNU Lesser General Public License", "GNU LGPL", "LGPL") for version in ("version 3", "v3", "v3.0", "3.0")],
    "GPL": ["GNU General Public License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "AGPL-3.0": [f"{name} {version}" for name in ("GNU Affero General Public License", "GNU AGPL", "AGPL") for version in ("version 3", "v3", "v3.0", "3.0")],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2", "Mozilla Public License 2.0", "Mozilla Public License v2.0"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": ["The Unlicense", "Unlicense License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0 license", "Creative Commons Zero", "Creative Commons CC0"],
    **{
        f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {name} 4.0", f"Creative Commons {name} License 4.0"]
        for code, name in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}
# What stands before the name. With short names, a verb makes up five words.
LEADS = [f"{verb} under{article}" for verb in ("licensed", "released", "distributed", "available", "published", "provided", "is licensed", "are licensed", "is released") for article in ("", " the", " a", " an")]
LEADS += ["under the", "under a", "under", "the terms of the", "subject to the"]
# Usual notices in other words.
OTHERS = [
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]
WORDS = 5
BANDS = 12
ROWS = 2
PASSAGE = 32  # shingles; longer texts are searched for in passages of this length
SHORT = 10  # notices with fewer shingles must be complete: one word may be the version


def known_texts() -> list[tuple[str, str]]:
    """Licences and texts to find them by: usual notices, and the complete
    texts in the folder ``license_texts``."""
    notices = [(license, f"{lead} {name}") for license, names in NAMES.items() for name in names for lead in LEADS]
    return [*notices, *OTHERS, *((p.stem, p.read_text("utf-8")) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt")))]


def shingles(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` letter or digit words, in lower case."""
    hashes = F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - words + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))

    return bound(hashes, runs)


def signature(window: Column) -> Column:
    """One value per band: the smallest hashes of the window's shingles under
    ``ROWS`` seeds each."""

    def smallest(w: Column, seed: Column) -> Column:
        # A second parameter of the lambda would be the position in the window.
        return F.array_min(F.transform(w, lambda h: F.xxhash64(h, seed)))

    def bands(w: Column) -> Column:
        least = [smallest(w, F.lit(seed)) for seed in range(BANDS * ROWS)]
        return F.array(*[F.xxhash64(F.lit(b), *least[b * ROWS : (b + 1) * ROWS]) for b in range(BANDS)])

    return bound(window, bands)


def _passages(spark: SparkSession, known: Iterable[tuple[str, str]], containment: float) -> list[tuple[str, list[int]]]:
    """Names and distinct shingles of all notices, and of long texts cut into
    passages. A passage that texts of several licences hold names them all."""
    table = spark.createDataFrame(list(known), "license string, text string")
    rows = table.select("license", F.array_distinct(shingles(F.col("text"))).alias("wanted")).filter(F.size("wanted") > 0).collect()  # one row per text given
    long = [(r["license"], frozenset(r["wanted"])) for r in rows if len(r["wanted"]) > PASSAGE]
    found = {}
    for license, wanted in rows:
        last = max(0, len(wanted) - PASSAGE)
        for at in {*range(0, last, PASSAGE), last}:
            part = wanted[at : at + PASSAGE]
            holders = {name for name, whole in long if len(part) >= SHORT and len(whole.intersection(part)) >= containment * len(part)}
            found[" or ".join(sorted(holders | {license})), tuple(part)] = None
    # A short notice that holds a shorter one of its licence is found by that.
    inner = {(name, part): [(name, part[i:j]) for i in range(len(part)) for j in range(i + 1, len(part) + 1) if j - i < len(part)] for name, part in found if len(part) < SHORT}
    return [(name, list(part)) for name, part in found if not any(p in found for p in inner.get((name, part), []))]


def _bands(window: Column) -> Column:
    """Short notices must be complete, so one hash of the whole finds them."""
    return F.when(F.col("length") < SHORT, F.array(F.xxhash64(window))).otherwise(signature(window))


def find_licenses(docs: DataFrame, known: Iterable[tuple[str, str]] | None = None, containment: float = 0.8) -> DataFrame:
    """Documents that contain at least ``containment`` of the shingles (runs of
    five words) of a licence notice, or of a passage of a complete licence, in
    one place. Notices of fewer than 14 words must be complete.

    ``known`` has pairs of a licence and a text, by default ``known_texts``.
    Long texts are cut into passages, so that any part of a licence of some 70
    words is found, with or without its opening. ``license`` joins the names
    by "or" where a passage stands in several licences.

    For each length of notice, windows of that many shingles move over the
    text by an eighth of their length. A window within a sixteenth of a
    complete notice shares 15 of 17 shingles with it; both values of a
    band agree with probability 0.78, and all 12 bands miss it with
    probability 1e-8. A notice of which a fifth is missing is still found with
    probability 0.99. Notices that share a band with a window are then held
    against the shingles there, a quarter of a length further on both sides.

    Returns ``doc_id``, ``license``, ``containment`` (the best place) and
    ``first_word`` (its position), one row per document id and licence. Null
    and short texts give none. Texts without any shingle of a notice are set
    aside before windows are made. Notices need five words or more.
    """
    spark = docs.sparkSession
    passages = _passages(spark, known_texts() if known is None else known, containment)
    templates = spark.createDataFrame(passages, "license string, wanted array<long>").select("license", "wanted", F.size("wanted").alias("length")).withColumn("bands", _bands(F.col("wanted")))
    hashes = ", ".join(f"{h}L" for h in sorted({h for _, wanted in passages for h in wanted}))
    lengths = F.array(*[F.lit(n) for n in sorted({len(wanted) for _, wanted in passages})])
    length, found = F.col("length"), F.col("found")
    step = F.greatest(F.lit(1), F.floor(length / 8)).cast("int")
    margin = F.ceil(length / 4).cast("int")
    places = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("found") - length + step - 1), step)

    def possible(at: Column) -> Column:
        marks = F.slice("marks", at + 1, length)
        return F.array_contains(marks, True) & ((length >= SHORT) | ~F.array_contains(marks, False))

    def window(at: Column) -> Column:
        near = F.slice(found, F.greatest(F.lit(0), at - margin) + 1, length + 2 * margin)
        return F.struct(at.alias("at"), F.slice(found, at + 1, length).alias("window"), near.alias("near"))

    windows = (
        docs.select("doc_id", shingles(F.col("text")).alias("found"))
        .withColumn("marks", F.expr(f"transform(found, h -> h IN ({hashes}))"))
        .filter(F.array_contains("marks", True))
        .select("doc_id", "found", "marks", F.explode(lengths).alias("length"))
        .select("doc_id", "length", F.explode(F.transform(F.filter(places, possible), window)).alias("w"))
        .select("doc_id", "length", "w.at", "w.near", F.posexplode(_bands(F.col("w.window"))).alias("band", "value"))
    )
    bands = templates.select("license", "wanted", "length", F.posexplode("bands").alias("band", "value"))
    share = F.size(F.array_intersect("wanted", "near")) / length
    return (
        windows.join(F.broadcast(bands), ["length", "band", "value"])
        .select("doc_id", "license", share.alias("containment"), F.when(F.col("length") < SHORT, 1.0).otherwise(containment).alias("least"), F.col("at").alias("first_word"))
        .filter(F.col("containment") >= F.col("least"))
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", -F.col("first_word"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.col2")).alias("first_word"))
    )
