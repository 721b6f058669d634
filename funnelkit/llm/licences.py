"""Licence notices in texts.

A logistic regression on hashed single words and word pairs assigns passages
to a licence family or to ordinary text.  Line breaks and comment marks don't
count, so a wrapped header is read as one paragraph, and passages of several
lengths slide over each text, so a notice is found in a paragraph of any length.
The model is trained on cuttings of known notices and on lines of the corpus;
ordinary lines kept apart set the score from which a family counts as known.
A prediction stands only where most of one of the family's notices is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.hashing import PUNCTUATION, WHITE_SPACE, Texts, chunks, mix, word_hashes

#: Usual notices per licence family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": ["Licensed under the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": ["Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright."],
}
FAMILIES = [*NOTICES]
BUCKETS = 1 << 18
COVERAGE = 0.75
#: Passages of so many words are scored, one at every third of their length.
PASSAGES = (5, 10, 20, 40)
#: Ordinary lines for training: how many, and their longest length in characters.
ORDINARY_LINES, LINE_CHARS = 3000, 2000
WORD = re.compile(r"[^\W_]+")


def paragraph_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of words and of word pairs, and the paragraph of each word.

    A pair of words that a paragraph or text ends between is given the bucket of the first word.
    """
    words, _, starts = word_hashes(texts, WHITE_SPACE | PUNCTUATION)
    breaks = np.union1d(np.flatnonzero(texts.data == 10), texts.bounds[1:-1])
    paragraph = np.searchsorted(breaks, starts, side="right")
    pairs = words.copy()
    joined = np.flatnonzero(paragraph[1:] == paragraph[:-1])
    pairs[joined] = mix(words[joined] * np.uint64(3) + words[joined + 1])
    mask = np.uint64(BUCKETS - 1)
    return (words & mask).astype(np.int64), (pairs & mask).astype(np.int64), paragraph


def _means(texts: Texts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean feature weights of each paragraph with words, and the paragraph's first word's place."""
    words, pairs, paragraph = paragraph_features(texts)
    if not len(words):
        return np.empty((0, weights.shape[1])), np.empty(0, np.int64)
    first = np.flatnonzero(np.diff(paragraph, prepend=-1))
    total = np.add.reduceat(weights[words] + weights[pairs], first, axis=0)
    return total / (2 * np.diff(np.append(first, len(words))))[:, None], first


@dataclass
class Model:
    """Class 0 is ordinary text, class i the i-th family."""

    weights: np.ndarray
    bias: np.ndarray
    known_from: float
    known: np.ndarray

    def margins(self, texts: Texts) -> np.ndarray:
        """Log-odds of each family against ordinary text, per paragraph with words."""
        logits = _means(texts, self.weights)[0] + self.bias
        return logits[:, 1:] - logits[:, :1]


def _as_texts(lines: list[str]) -> Texts:
    return next(chunks(pa.array(lines), limit=1 << 40))


def fit(ordinary: list[str], cuttings: int = 60, seed: int = 10) -> Model:
    """Train on cuttings of the notices and on ordinary lines; every third of these calibrates.

    Only words and pairs of the notices get weights; all others speak for ordinary text by thinning them out.
    """
    rng = np.random.default_rng(seed)
    lines, classes, around = [], [], " ".join(ordinary).split()
    for label, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = notice.split()
            for i in range(cuttings):
                start, size = int(rng.integers(0, max(1, len(around) - 6))), 0 if i % 3 else 3
                kept = [w for w in words if i < 10 or rng.random() > 0.08] or words
                lines.append(" ".join([*around[start : start + size], *kept, *around[start + 3 : start + 3 + size]]))
                classes.append(label)
    # Single words and parts of a wrapped notice are no ordinary lines.
    usual = [x for x in ordinary if 3 * len(_pairs(x) & _ANY_NOTICE) < len(_pairs(x))]
    train, apart = [x for i, x in enumerate(usual) if i % 3], usual[::3]
    lines, y = [*lines, *train], np.array([*classes, *[0] * len(train)])
    used = np.unique(np.concatenate(paragraph_features(_as_texts([n for x in NOTICES.values() for n in x]))[:2]))
    words, pairs, paragraph = paragraph_features(_as_texts(lines))
    x = np.zeros((len(lines), len(used)), np.float32)
    for features in (words, pairs):
        column = np.searchsorted(used, features).clip(max=len(used) - 1)
        known = used[column] == features
        np.add.at(x, (paragraph[known], column[known]), 1)
    x /= 2 * np.bincount(paragraph, minlength=len(lines))[:, None]
    target = np.eye(len(FAMILIES) + 1, dtype=np.float32)[y]
    weight = (1 / np.bincount(y, minlength=target.shape[1]).clip(1))[y][:, None].astype(np.float32)
    weight /= weight.sum()
    w, b = np.zeros((len(used), target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    speed = np.zeros_like(w)
    for _ in range(150):
        logits = x @ w + b
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - target) * weight
        speed = 0.9 * speed + x.T @ error
        w, b = w - 200 * speed, b - error.sum(0)
    model = Model(np.zeros((BUCKETS, target.shape[1]), np.float32), b, 0.0, np.zeros(BUCKETS, bool))
    model.weights[used], model.known[used] = w, True
    if apart:
        highest = model.margins(_as_texts(apart)).max(1)
        model.known_from = max(0.0, float(np.quantile(highest, 0.999)))
    return model


def _pairs(text: str) -> set[tuple[str, ...]]:
    words = WORD.findall(text.lower())
    return {*zip(words, words[1:], strict=False)}


_NOTICE_PAIRS = {family: [_pairs(n) for n in notices] for family, notices in NOTICES.items()}
_ANY_NOTICE = {pair for notices in _NOTICE_PAIRS.values() for notice in notices for pair in notice}


def confirmed(text: str, families: list[str]) -> list[tuple[str, int, int, float]]:
    """(family, start, end, share held) of each place that holds most of a notice of one of the families.

    Where several notices lie over each other, the one with more words stands.
    """
    words = list(WORD.finditer(text))
    lower = [w[0].lower() for w in words]
    pairs = list(zip(lower, lower[1:], strict=False))
    found = []
    for family in families:
        for notice in _NOTICE_PAIRS[family]:
            at = [i for i, pair in enumerate(pairs) if pair in notice]
            first, reach = 0, len(notice) + len(notice) // 3
            while first < len(at):
                held = [i for i in at[first : first + reach + 1] if i <= at[first] + reach]
                share = len({pairs[i] for i in held}) / len(notice)
                if share >= COVERAGE:
                    found.append((len(notice) * share, family, words[held[0]].start(), words[held[-1] + 1].end(), share))
                first += len(held) if share >= COVERAGE else 1
    kept: list[tuple[str, int, int, float]] = []
    for _, family, start, end, share in sorted(found, key=lambda x: (-x[0], x[1:])):
        if all(end <= s or e <= start for _, s, e, _ in kept):
            kept.append((family, start, end, share))
    return sorted(kept, key=lambda x: x[1:])


def likely_passages(texts: Texts, model: Model) -> Iterator[tuple[int, int, int, list[str]]]:
    """(text, start byte, end byte, families) of each stretch of passages that look like a licence notice.

    Sums of the weights up to each word give the score of every passage at once.
    """
    words, first, starts = word_hashes(texts, WHITE_SPACE | PUNCTUATION)
    pairs = words.copy()
    pairs[:-1] = mix(words[:-1] * np.uint64(3) + words[1:])
    mask = np.uint64(BUCKETS - 1)
    known = model.known[words & mask] | model.known[pairs & mask]
    for text, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if not known[a:b].any():
            continue
        part = slice(a, b)
        sums = np.zeros((b - a + 1, model.weights.shape[1]))
        np.cumsum(model.weights[words[part] & mask] + model.weights[pairs[part] & mask], axis=0, out=sums[1:])
        hits = np.zeros((b - a + 1, len(FAMILIES)), np.int64)
        for size in PASSAGES:
            begin = np.arange(0, max(1, b - a - size + size // 3), size // 3)
            end = np.minimum(begin + size, b - a)
            logits = (sums[end] - sums[begin]) / (2 * (end - begin))[:, None] + model.bias
            row, family = np.nonzero(logits[:, 1:] - logits[:, :1] > model.known_from)
            # Half a passage more on both sides, since a notice may reach beyond the best passage.
            np.add.at(hits, (np.maximum(begin[row] - size // 2, 0), family), 1)
            np.add.at(hits, (np.minimum(end[row] + size // 2, b - a), family), -1)
        inside = np.cumsum(hits, axis=0)[:-1] > 0
        edges = np.flatnonzero(np.diff(inside.any(1), prepend=False, append=False))
        for begin, end in edges.reshape(-1, 2):
            stop = starts[a + end] if a + end < b else texts.bounds[text + 1]
            yield text, int(starts[a + begin]), int(stop), [FAMILIES[i] for i in np.flatnonzero(inside[begin:end].any(0))]


def find_licences(docs: DataFrame, sample_docs: int = 400) -> DataFrame:
    """(doc_id, families, notices) for each row of ``docs``.

    ``notices`` lists each licence notice with its family, its character span
    and the share of the known notice that it holds; ``families`` the distinct families.  Null and empty texts have none, other
    columns are ignored, and an empty table gives no rows.  Ordinary paragraphs
    for training come from the ``sample_docs`` documents with the smallest id
    hashes: ``ORDINARY_LINES`` distinct lines of at most ``LINE_CHARS`` characters.
    """
    sample = docs.filter("text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    lines = docs.join(F.broadcast(sample), "doc_id").select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.filter(F.length("line").between(1, LINE_CHARS)).groupBy("line").count()
    ordinary = [r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(ORDINARY_LINES).collect()]
    model = docs.sparkSession.sparkContext.broadcast(fit(ordinary))
    notice = pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for texts in chunks(batch.column(1)):
                for text, begin, end, families in likely_passages(texts, model.value):
                    at = texts.bounds[text]
                    for family, start, stop, share in confirmed(texts.data[begin:end].tobytes().decode(), families):
                        before = len(texts.data[at:begin].tobytes().decode())
                        found[texts.first + text].append(
                            {"family": family, "start": before + start, "end": before + stop, "coverage": share}
                        )
            families = [sorted({n["family"] for n in notices}) for notices in found]
            columns = [batch.column(0), pa.array(families, pa.list_(pa.string())), pa.array(found, pa.list_(notice))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "families", "notices"])

    schema = (
        "doc_id long, families array<string>, "
        "notices array<struct<family: string, start: long, end: long, coverage: double>>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, schema)
