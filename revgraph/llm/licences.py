"""Licence families stated in documents, by a trained passage classifier.

A logistic regression on sparse word n-grams tells licence families and an
unknown class apart.  It is trained on notices of each family, whole and with
words lost, against paragraphs of the corpus itself; how sure it must be is
calibrated on further such paragraphs.  It judges each passage that holds most
of the n-grams of one of the family's notices, wherever its lines break.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.llm.samples import lowest_hashes
from revgraph.llm.textarrays import mix, text_slices, word_hashes

FEATURE_BITS = 16
SAMPLE_PARAGRAPHS = 4_000
SAMPLE_CHARS = 1_000
LEAST_SHARE = 0.6
LEAST_FREE = 0.3

#: Licences by family, as SPDX writes them, up to the part that tells versions of a family apart.
SPDX_IDS = {
    "Apache": ["Apache-2.0"],
    "MIT": ["MIT"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.0", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["AGPL-3.0"],
    "MPL": ["MPL-1.1", "MPL-2.0"],
    "CC-BY": ["CC-BY-2.0", "CC-BY-2.5", "CC-BY-3.0", "CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-2.0", "CC-BY-SA-2.5", "CC-BY-SA-3.0", "CC-BY-SA-4.0"],
    "CC-BY-NC": ["CC-BY-NC-2.0", "CC-BY-NC-2.5", "CC-BY-NC-3.0", "CC-BY-NC-4.0"],
    "CC0": ["CC0-1.0"],
}

#: Common wordings of licence notices by family; the words in brackets name the licence.
WORDINGS = {
    "Apache": [
        "Licensed under the [Apache License], Version 2.0",
        "Licensed under the [Apache License], Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "MIT": [
        "Released under the [MIT License]",
        "This project is licensed under the [MIT License]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a [BSD-style] license",
        "Released under the [BSD License]",
    ],
    "GPL": [
        "This work is licensed under the [GNU General Public License], version 3",
        "Licensed under the [GNU General Public License]",
        "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the Free Software Foundation",
    ],
    "LGPL": [
        "Licensed under the [GNU Lesser General Public License]",
        "under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation",
        "This library is free software: you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation",
    ],
    "AGPL": [
        "Licensed under the [GNU Affero General Public License]",
        "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons [Attribution 4.0] International License",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons [Attribution-ShareAlike 4.0] International License",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons [Attribution-NonCommercial 4.0] International License",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Released under [CC0 1.0] Universal public domain dedication",
    ],
}

NOTICES = {
    family: wordings
    + [
        f"{lead} {spdx}]"
        for spdx in SPDX_IDS[family]
        for lead in ("Licensed [under", "[License:", "SPDX-License-[Identifier:")
    ]
    for family, wordings in WORDINGS.items()
}

_WORDS = np.zeros(256, bool)
_WORDS[48:58] = _WORDS[65:91] = _WORDS[97:123] = _WORDS[128:] = True
_NEWLINE = 10


def document_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word and every pair of neighbours, a row of two each, over all texts.

    Returns ``(grams, first, lines)``: text ``t`` is
    ``grams[first[t]:first[t + 1]]`` and ``lines`` holds each line's first
    word.  Pairs reach over line breaks; a text's first word has a pair with
    its start.
    """
    breaks = np.unique(np.concatenate((offsets, np.flatnonzero(data == _NEWLINE) + 1)))
    words, lines = word_hashes(data, breaks, _WORDS)
    first = lines[np.searchsorted(breaks, offsets)]
    pairs = words.copy()
    pairs[1:] = mix(words[1:] + words[:-1] * np.uint64(31))
    starts = first[:-1][np.diff(first) > 0]
    pairs[starts] = mix(words[starts] * np.uint64(31))
    return np.column_stack((words, pairs)), first, lines


def _grams_of(texts: list[str]) -> list[np.ndarray]:
    lines = [re.sub(r"\s+", " ", t) for t in texts]
    found = []
    for line in lines:
        data = np.frombuffer(line.encode(), np.uint8)
        found.append(document_grams(data, np.array([0, len(data)]))[0])
    return found


def _naming_pairs(notice: str, pairs: np.ndarray) -> np.ndarray:
    """Those of a notice's ``pairs`` that lie within its brackets."""
    before, _, name = notice.partition("[")
    start, length = (len(re.findall(r"[^\W_]+", part)) for part in (before, name.partition("]")[0]))
    return pairs[start + 1 : start + length]


@dataclass
class LicenceModel:
    """Class 0 is unknown, class ``k`` the family ``families[k - 1]``.

    Each notice is its family's class, its word pairs and those of them that
    name the licence.
    """

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    notices: list[tuple[int, np.ndarray, np.ndarray]]
    known: np.ndarray
    least_chance: float = 0.5
    members: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.members = [np.isin(self.known, pairs) for _, pairs, _ in self.notices]

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Each class's chance for one passage."""
        features = np.unique(grams.ravel() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        score = self.bias + self.weights[features].sum(axis=0) / np.sqrt(max(len(features), 1))
        likely = np.exp(score - score.max())
        return likely / likely.sum()

    def passages(self, grams: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, np.ndarray]]:
        """``(missing - held, length, family, words)`` of every passage that holds ``LEAST_SHARE`` of a notice's pairs.

        ``words`` are the places of the pairs held, all that name the licence
        among them.  A passage lies in one text and is at most half as long
        again as the notice, and a few words.
        """
        at = np.minimum(np.searchsorted(self.known, grams[:, 1]), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == grams[:, 1])
        present = np.zeros(len(self.known), bool)
        present[at[hits]] = True
        found = []
        for (family, _, naming), member in zip(self.notices, self.members):
            if not present[np.searchsorted(self.known, naming)].all():
                continue
            size = int(member.sum())
            place = hits[member[at[hits]]]
            kind = at[place]
            text_end = first[np.searchsorted(first, place, "right")]
            end = np.searchsorted(place, np.minimum(place + size + size // 2 + 4, text_end))
            for i in np.flatnonzero(end - np.arange(len(place)) >= LEAST_SHARE * size):
                held = place[i + np.unique(kind[i : end[i]], return_index=True)[1]]
                if len(held) >= LEAST_SHARE * size and np.isin(naming, grams[held, 1]).all():
                    found.append((size - 2 * len(held), int(held.max() - held.min()), family, held))
        return found

    def statements(self, grams: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """First word, family and chance of every passage that states a licence.

        The passages closest to a notice come first.  Another one may share
        words with them, as in "under the MIT or the Apache License", but needs
        ``LEAST_FREE`` of its notice for itself: "CC BY-NC" does not state "CC BY".
        """
        taken = np.zeros(len(grams), bool)
        for rest, _, family, held in sorted(self.passages(grams, first), key=lambda p: (p[0], p[1], p[3].min())):
            free = held[~taken[held]]
            if len(free) < LEAST_FREE * (rest + 2 * len(held)):
                continue
            start, end = held.min(), held.max() + 1
            chances = self.chances(grams[start:end][~taken[start:end]])
            if 1 - chances[0] >= self.least_chance and 1 + int(chances[1:].argmax()) == family:
                taken[held] = True
                yield int(start), self.families[family - 1], float(chances[family])


def fitted_licences(others: list[str], seed: int = 0) -> LicenceModel:
    """Train on ``NOTICES`` against ``others``, paragraphs taken to state no licence; half of them calibrate."""
    draw = np.random.default_rng(seed)
    families = list(NOTICES)
    notices = [
        (k + 1, g[1:, 1], _naming_pairs(notice, g[:, 1]))
        for k, f in enumerate(families)
        for notice, g in zip(NOTICES[f], _grams_of(NOTICES[f]))
    ]
    known = np.unique(np.concatenate([pairs for _, pairs, _ in notices]))
    # A paragraph that holds a notice's wording says nothing about the unknown class.
    background = [g for g in _grams_of(others) if len(g) and np.isin(g[:, 1], known).mean() < 0.3]
    rows, classes = background[::2], [0] * len(background[::2])
    for k, family in enumerate(families):
        for notice in NOTICES[family]:
            words = notice.split()
            for _ in range(40 if notice in WORDINGS[family] else 10):
                kept = [w for w in words if draw.random() < 0.9] or words
                lead = draw.random() < 0.5 and len(others) > 0
                start = " ".join(others[draw.integers(len(others))].split()[-12:]) if lead else ""
                rows += _grams_of([f"{start} {' '.join(kept)}"])
                classes.append(k + 1)
    size, truth = 1 << FEATURE_BITS, np.array(classes)
    features = [np.unique(g.ravel() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for g in rows]
    used, column = np.unique(np.concatenate(features), return_inverse=True)
    count = np.array([len(f) for f in features])
    row = np.repeat(np.arange(len(rows)), count)
    value = 1 / np.sqrt(count)[row]
    n_classes = len(families) + 1
    weights, bias = np.zeros((len(used), n_classes)), np.zeros(n_classes)
    spread = np.full_like(weights, 1e-8)
    for _ in range(150):
        score = bias + np.column_stack([np.bincount(row, value * weights[column, k], len(rows)) for k in range(n_classes)])
        likely = np.exp(score - score.max(axis=1, keepdims=True))
        off = likely / likely.sum(axis=1, keepdims=True)
        off[np.arange(len(rows)), truth] -= 1
        slope = np.column_stack([np.bincount(column, value * off[row, k], len(used)) for k in range(n_classes)])
        slope = slope / len(rows) + 1e-5 * weights
        spread += slope**2
        weights -= 0.3 * slope / np.sqrt(spread)
        bias -= 0.5 * off.mean(axis=0)
    full = np.zeros((size, n_classes), np.float32)
    full[used] = weights
    model = LicenceModel(families, full, bias, notices, known)
    other = [1 - model.chances(g)[0] for g in background[1::2]]
    model.least_chance = max(0.5, float(np.quantile(other, 0.999))) if other else 0.5
    return model


def trained_licences(docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenceModel:
    """Fit on at most ``sample_paragraphs`` paragraphs of ``docs(doc_id, text)``, drawn by hash, one of a document.

    The sample is of paragraphs up to ``SAMPLE_CHARS`` long, which bounds its size.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    line = F.element_at(lines, (F.pmod(F.xxhash64("text"), F.size(lines)) + 1).cast("int"))
    found = docs.select(line.alias("line"), F.xxhash64("doc_id", "text").alias("place"))
    found = found.where("trim(line) <> ''").where(F.length("line") <= SAMPLE_CHARS)
    rows = lowest_hashes(found, "place", sample_paragraphs).collect()
    return fitted_licences([r["line"] for r in rows])


def stated_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, licences, n_paragraphs, chance`` for every row of ``docs(doc_id, text)``.

    ``licences`` lists all families it states, in order of name;
    ``n_paragraphs`` counts the lines on which a statement begins and
    ``chance`` is the classifier's highest for one.  A text that is NULL or
    states none has an empty list, 0 and NULL.  Whole texts are looked at, and
    a statement may run over several lines.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                n = len(offsets) - 1
                families, counts, chances = [set() for _ in range(n)], np.zeros(n, np.int64), np.zeros(n)
                grams, first, lines = document_grams(data, offsets)
                begun = set()
                for word, family, chance in model.statements(grams, first):
                    text = np.searchsorted(first, word, "right") - 1
                    line = np.searchsorted(lines, word, "right")
                    families[text].add(family)
                    counts[text] += line not in begun
                    begun.add(line)
                    chances[text] = max(chances[text], chance)
                own = batch.column("doc_id").slice(row, n)
                listed = pa.array([sorted(f) for f in families], pa.list_(pa.string()))
                yield pa.record_batch(
                    [own, listed, pa.array(counts), pa.array(chances, mask=counts == 0)],
                    names=["doc_id", "licences", "n_paragraphs", "chance"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, licences array<string>, n_paragraphs long, chance double")
