"""Find licence notices in texts with a trained paragraph classifier.

Notices are often wrapped, so besides single lines also runs of a few lines
without an empty one between them are classified. Of runs that overlap, the one
that covers a notice best counts, and the shortest of equals.

A multinomial logistic regression over sparse word pairs tells licence families
from ordinary text. It learns from variants of the notices below, with words
lost and neighbours added, and from a bounded sample of the corpus's own
paragraphs as the class ``unknown``. Its probabilities are calibrated on held-out
variants by one temperature. A prediction counts as confirmed only if the
paragraph also covers a notice of that family well and has the words that set
it apart from every other family's notices; otherwise it is reported as
``unknown``. So licences that are not listed here are not taken for similar ones.

Nulls and odd rows: null and empty texts hold no notices. A text without line
breaks is one paragraph, however long. Repeated rows are reported repeatedly. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import text_session

#: Sentences of each licence's own text or of its recommended notice.
TEXTS = {
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Use of this source code is governed by a BSD-style license."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all rights reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."],
}
#: Each family's SPDX identifiers and the names that notices call it by.
NAMES = {
    "AGPL": (["AGPL-3.0"], ["GNU Affero General Public License, version 3"]),
    "Apache-1.1": (["Apache-1.1"], ["Apache License, Version 1.1"]),
    "Apache-2.0": (["Apache-2.0"], ["Apache License, Version 2.0"]),
    "BSD": (["BSD-2-Clause", "BSD-3-Clause"], ["BSD License"]),
    "BSL-1.0": (["BSL-1.0"], ["Boost Software License, Version 1.0"]),
    "CC0": (["CC0-1.0"], ["CC0 1.0 Universal"]),
    "EPL-1.0": (["EPL-1.0"], ["Eclipse Public License, Version 1.0"]),
    "EPL-2.0": (["EPL-2.0"], ["Eclipse Public License, Version 2.0"]),
    "GPL": (["GPL-2.0", "GPL-3.0"], ["GNU General Public License, version 2", "GNU General Public License, version 3"]),
    "ISC": (["ISC"], ["ISC License"]),
    "LGPL": (["LGPL-2.1", "LGPL-3.0"], ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License, version 3"]),
    "MIT": (["MIT"], ["MIT License"]),
    "MPL-1.1": (["MPL-1.1"], ["Mozilla Public License, version 1.1"]),
    "MPL-2.0": (["MPL-2.0"], ["Mozilla Public License, version 2.0"]),
    "Unlicense": (["Unlicense"], ["Unlicense"]),
    "Zlib": (["Zlib"], ["zlib License"]),
}
#: The Creative Commons licences: short and long spelling of what each adds to attribution.
CREATIVE_COMMONS = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}


def notices() -> dict[str, list[str]]:
    """The notices of each family: its own sentences and the usual wordings around its names."""
    out = {family: list(texts) for family, texts in TEXTS.items()}
    for family, (codes, names) in NAMES.items():
        found = out.setdefault(family, [])
        found += [f"SPDX-License-Identifier: {x}" for x in codes]
        found += [f"{verb} under the {x}" for x in names for verb in ("Licensed", "Released")]
    for short, long in CREATIVE_COMMONS.items():
        found = out.setdefault(f"CC-BY{short}", [])
        for version in ("3.0", "4.0"):
            found += [f"Licensed under CC BY{short} {version}", f"SPDX-License-Identifier: CC-BY{short}-{version}", f"licensed under a Creative Commons Attribution{long} {version} International License"]
    return dict(sorted(out.items()))


NOTICES = notices()
FAMILIES = ["unknown", *NOTICES]
#: Letters and digits of ASCII count, in lower case; other ASCII characters separate words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Lines that a wrapped notice can have.
WRAPPED = 8
FOUND = "doc_id long, paragraph int, family string, probability double, similarity double, confirmed boolean"


def pairs(paragraph: bytes) -> frozenset[tuple[bytes, bytes]]:
    words = paragraph.translate(PLAIN).split()
    return frozenset(zip(words, words[1:]))


NOTICE_PAIRS = {family: [pairs(x.encode()) for x in texts] for family, texts in NOTICES.items()}
#: In how many families' notices a word pair stands.
SPREAD = Counter(x for sets in NOTICE_PAIRS.values() for x in set().union(*sets))
#: Word pairs that name a licence stand in the notices of so many families at most: its own and another version's.
NAMING = 2


@dataclass
class Classifier:
    """A weight per word pair and family; the last row of ``weights`` is the intercept."""

    columns: dict[tuple[bytes, bytes], int]
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, found: set[tuple[bytes, bytes]]) -> np.ndarray:
        z = self.weights[[*(self.columns[x] for x in found if x in self.columns), -1]].sum(axis=0) / self.temperature
        z = np.exp(z - z.max())
        return z / z.sum()


def variants(seed: int, count: int) -> list[tuple[set, int]]:
    """Notices with words lost at random and foreign words around them."""
    random, out = np.random.default_rng(seed), []
    for family, texts in NOTICES.items():
        for notice in texts:
            words = notice.encode().translate(PLAIN).split()
            for loss in np.linspace(0, 0.3, count):
                left = [w for w in words if random.random() >= loss]
                out.append((set(zip(left, left[1:])), FAMILIES.index(family)))
    return out


def fit_licences(ordinary: list[bytes], seed: int = 5, rounds: int = 400) -> Classifier:
    """Train on notice variants and on ordinary paragraphs, except for those that cover a notice."""
    columns = {x: i for i, x in enumerate(sorted({x for sets in NOTICE_PAIRS.values() for s in sets for x in s}))}
    plain = [p for p in map(pairs, ordinary) if max(similarity(p, f) for f in NOTICE_PAIRS) < 0.5]
    # Single pairs of a notice also occur in ordinary text.
    plain += [{x} for x in columns] + [set()] * 50
    rows = [*variants(seed, 12), *((p, 0) for p in plain)]
    x, y = np.zeros((len(rows), len(columns) + 1), np.float32), np.zeros((len(rows), len(FAMILIES)), np.float32)
    for i, (found, family) in enumerate(rows):
        x[i, [columns[p] for p in found if p in columns]] = 1
        y[i, family] = 1
    x[:, -1] = 1
    weights, speed = np.zeros((x.shape[1], len(FAMILIES)), np.float32), 0
    for _ in range(rounds):
        z = x @ weights
        z = np.exp(z - z.max(axis=1, keepdims=True))
        speed = 0.9 * speed + x.T @ (y - z / z.sum(axis=1, keepdims=True)) / len(rows) - 1e-5 * weights
        weights += 2.0 * speed
    model, held = Classifier(columns, weights.astype(float)), [*variants(seed + 1, 8), *((p, 0) for p in plain[::7])]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(model.predict(p)[k], 1e-12)) for p, k in held)

    model.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
    return model


def tells_apart(found: set, notice: frozenset, family: str) -> bool:
    """Whether a paragraph has the words that set a notice apart from those of all other families, and from unknown licences."""
    return any(SPREAD[x] <= NAMING for x in found & notice) and all(found & x for x in differences(notice, family))


@lru_cache(None)
def differences(notice: frozenset, family: str) -> list[frozenset]:
    """What a notice has and a notice of another family lacks, for each such notice; only the smallest sets."""
    out: list[frozenset] = []
    for x in sorted({notice - other for name, sets in NOTICE_PAIRS.items() if name != family for other in sets}, key=len):
        if not any(y <= x for y in out):
            out.append(x)
    return out


def similarity(found: set, family: str, least: float = 0.0) -> float:
    """The largest share of a notice's word pairs that a paragraph has; at ``least`` and above only if they tell the family."""
    shares = sorted(((len(found & x) / len(x), i) for i, x in enumerate(NOTICE_PAIRS[family])), reverse=True)
    told = (s for s, i in shares if s < least or tells_apart(found, NOTICE_PAIRS[family][i], family))
    return next(told, 0.0)


def wrapped_notices(model: Classifier, lines: list[bytes], least: float) -> dict[int, tuple[int, int, float, float]]:
    """Confirmed notices of several lines: by first line the number of lines, the family, its probability and the similarity."""
    words = [x.translate(PLAIN).split() for x in lines]
    known = model.columns.keys()
    own = [known & zip(x, x[1:]) if len(x) > 1 else set() for x in words]
    across = [{(a[-1], b[0])} & known if a and b else set() for a, b in zip(words, words[1:])]
    runs = []
    for i, first in enumerate(own):
        if not first and not (i < len(across) and across[i]):
            continue
        found = set(first)
        for j in range(i + 1, min(i + WRAPPED, len(lines))):
            if not words[j]:
                break
            new = (own[j] | across[j - 1]) - found
            found |= new
            if new and len(found) > 1 and any(SPREAD[x] <= NAMING for x in found) and any(len(found & x) >= least * len(x) for sets in NOTICE_PAIRS.values() for x in sets):
                p = model.predict(found)
                if (k := int(p.argmax())) and (s := similarity(found, FAMILIES[k], least)) >= least:
                    runs.append((-s, j - i + 1, i, k, float(p[k])))
    for i, found in enumerate(own if runs else []):
        if found and (k := int((p := model.predict(found)).argmax())) and (s := similarity(found, FAMILIES[k], least)) >= least:
            runs.append((-s, 1, i, k, float(p[k])))
    taken, out = set(), {}
    for s, n, i, k, p in sorted(runs):
        if taken.isdisjoint(range(i, i + n)):
            taken.update(range(i, i + n))
            if n > 1:
                out[i] = n, k, p, -s
    return out


def scanned(model: Classifier, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, idle = model.columns.keys(), int(model.predict(set()).argmax())
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                lines, end = (text or b"").split(b"\n"), 0
                wrapped = wrapped_notices(model, lines, least) if len(lines) > 1 else {}
                for number, paragraph in enumerate(lines):
                    if number in wrapped:
                        n, k, probability, s = wrapped[number]
                        end = number + n
                        rows.append(row)
                        out.append((number, FAMILIES[k], probability, s, True))
                    if number < end:
                        continue
                    found = pairs(paragraph) & known
                    if not found and idle == 0:
                        continue
                    p = model.predict(found)
                    if (k := int(p.argmax())) != 0:
                        s = similarity(found, FAMILIES[k], least)
                        rows.append(row)
                        out.append((number, FAMILIES[k] if s >= least else "unknown", float(p[k]), s, s >= least))
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "paragraph", "family", "probability", "similarity", "confirmed"])

    return run


def licence_notices(docs: DataFrame, sample: int = 2_000, least_similarity: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line or run of lines that the classifier takes for a licence notice; ``paragraph`` is the first line's number.

    ``sample`` bounds the ordinary paragraphs that the classifier learns from:
    the first ones by hash. All paragraphs of all texts are classified.
    """
    text_session(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    first = texts.where("text IS NOT NULL").select("doc_id", F.substring(F.substring_index("text", "\n", 1), 1, 2000).alias("p"))
    # Every task sends its first rows to the driver. Only hashes that can be among the first of all are let through.
    share = min(1.0, 4 * sample / max(1, texts.count()))
    low = first.withColumn("h", F.xxhash64("doc_id", "p")).where(F.col("h") <= min(2**63 - 1, int(share * 2**64) - 2**63))
    ordinary = [r.p.encode() for r in low.orderBy("h", "p").limit(sample).collect()]
    return texts.mapInArrow(scanned(fit_licences(ordinary), least_similarity), FOUND)


def licence_notices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the corpus, by family."""
    return licence_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
