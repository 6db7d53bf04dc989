"""Finding licence notices with a trained classifier over sentences of each paragraph.

The model is a multinomial logistic regression over hashed word n-grams. It is
trained on the notices below, varied at random, against sentences of the corpus
itself. A decision needs two things: a probability above a limit that held-out
corpus sentences practically never reach, else the class is unknown, and most of
the words of one of the family's notices in the sentence.

A sentence may be wrapped over several lines. Lines are judged on their own, as
many notices have no full stop, and so are short spans of words across lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.decontamination import SEPARATORS
from shoplens.llm.workers import map_batches

#: Usual wording of short notices, by licence family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "This project is released under the Apache License 2.0",
        "You may not use this file except in compliance with the Apache License",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License",
        "Released under the terms of the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software, released under the GNU GPL version 2 or later",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
    ],
}
FAMILIES = [None, *NOTICES]

BUCKETS = 1 << 16
NGRAMS = (1, 2, 3)
#: Corpus sentences that stand for all other text: half train the model, half set the limit of the unknown class.
SAMPLE_DOCUMENTS = 200
SAMPLE_SENTENCES = 4_000
VARIANTS = 40
STEPS, RATE, DECAY = 80, 3.0, 1e-5
#: The limit of the unknown class lies between these, so that one odd sentence of a small corpus cannot silence the model.
MIN_PROBABILITY, MAX_LIMIT = 0.5, 0.9
#: Share of a notice's distinct words that a sentence must hold to confirm its family.
MIN_SHARED_WORDS = 0.75
#: Words of a span across lines, and from one span's start to the next; any 18 words in a row, as many as a notice has, lie in one span.
SPAN, STEP = 20, 3


def split_sentences(values: pa.Array) -> tuple[tb.Words, np.ndarray]:
    """The words of all rows, and the index of each sentence's first word.

    A sentence ends with its line, or at a full stop, exclamation or question mark before white space.
    """
    words = tb.split_words(values, SEPARATORS, lower=True)
    data = words.data
    stop = np.isin(data, [ord(c) for c in ".!?"])
    ends = np.concatenate([[0], np.cumsum(data == 10)])
    ends[1:-1] += np.cumsum(stop[:-1] & tb.WHITE_SPACE[data[1:]]) if len(data) > 1 else 0
    first = np.ones(len(words.starts), bool)
    first[1:] = (words.row[1:] != words.row[:-1]) | (ends[words.starts[1:]] > ends[words.ends[:-1]])
    return words, np.flatnonzero(first)


def wrapped_spans(words: tb.Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of overlapping spans over each sentence that goes on after a line break.

    ``first`` holds the first words that ``split_sentences`` gives. Lines without a word end a paragraph and its sentence.
    """
    data = words.data
    stops = np.zeros(len(data) + 1, np.int64)
    stops[1:-1] = np.cumsum(np.isin(data[:-1], [ord(c) for c in ".!?"]) & tb.WHITE_SPACE[data[1:]])
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    start, before = words.starts[first[1:]], words.ends[first[1:] - 1]
    ends = (words.row[first[1:]] != words.row[first[1:] - 1]) | (stops[start] > stops[before]) | (breaks[start] > breaks[before] + 1)
    begins = np.flatnonzero(np.concatenate([[True], ends]))
    begin, end = first[begins], np.append(first[begins[1:]], len(words.starts))
    wrapped = (np.diff(np.append(begins, len(first))) > 1) | (end - begin > SPAN)
    begin, end = begin[wrapped], end[wrapped]
    count = np.maximum(-(-(end - begin - SPAN) // STEP), 0) + 1
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(begin, count) + nth * STEP
    return at, np.minimum(at + SPAN, np.repeat(end, count))


def features(hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram numbers, and the sentence that holds each."""
    parts = [tb.windows(hashes, sentence, n) for n in NGRAMS]
    numbers = np.concatenate([found % np.uint64(BUCKETS) for found, _ in parts]).astype(np.int64)
    return numbers, np.concatenate([sentence[at] for _, at in parts])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LicenceModel:
    """Weights per n-gram bucket and family (the first is unknown), the least probability, and the notices' words."""

    weights: np.ndarray
    least: float
    notices: list[tuple[int, np.ndarray]]

    def probabilities(self, hashes: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        number, owner = features(hashes, sentence)
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(n))
        total = np.add.reduceat(self.weights[number[order]], starts, axis=0)
        return _softmax(total / np.sqrt(np.bincount(owner, minlength=n))[:, None])

    def confirmed(self, family: int, words: np.ndarray) -> bool:
        """Whether the words hold most of one of the family's notices."""
        return any(np.isin(notice, words).mean() >= MIN_SHARED_WORDS for of, notice in self.notices if of == family)

    def possible(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which ranges of words have enough words of some notice, repeated ones included, to be confirmed."""
        known = np.unique(np.concatenate([notice for _, notice in self.notices]))
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        at[known[at] != hashes] = len(known)
        out = np.zeros(len(first), bool)
        for _, notice in self.notices:
            total = np.concatenate([[0], np.cumsum(np.append(np.isin(known, notice), False)[at])])
            out |= total[last] - total[first] >= MIN_SHARED_WORDS * len(notice)
        return out

    def notices_in(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int, int, float]]:
        """First and last word, family and probability of the ranges of words that are notices."""
        likely = np.flatnonzero(self.possible(hashes, first, last))
        if not len(likely):
            return []
        first, last = first[likely], last[likely]
        sizes = last - first
        part = np.repeat(np.arange(len(first)), sizes)
        inside = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[part]
        chance = self.probabilities(hashes[inside], part, len(first))
        family = chance[:, 1:].argmax(axis=1) + 1
        best = chance[np.arange(len(first)), family]
        return [
            (int(first[i]), int(last[i]), int(family[i]), float(best[i])) for i in np.flatnonzero(best >= self.least)
            if self.confirmed(family[i], hashes[first[i] : last[i]])
        ]

    def same_words(self, family: int, other: int, words: np.ndarray) -> bool:
        """Whether all that makes the words a notice of ``family`` also belongs to a notice of ``other``."""
        wider = [notice for of, notice in self.notices if of == other]
        found = [notice[np.isin(notice, words)] for of, notice in self.notices if of == family and np.isin(notice, words).mean() >= MIN_SHARED_WORDS]
        return any(np.isin(part, notice).all() for part in found for notice in wider)


def join_notices(model: LicenceModel, hashes: np.ndarray, lines: list[tuple], spans: list[tuple]) -> list[tuple]:
    """The notices of single lines and of spans across lines, each once and in text order.

    A line's notice stands for the spans around it that name the same family, and gives way to a span of another
    family whose notice it is the beginning or end of. Overlapping spans of one family are one notice.
    """
    gone, joined = set(), []
    starts = np.array([line[0] for line in lines], np.int64)
    for first, last, family, chance in spans:
        near = range(max(int(np.searchsorted(starts, first, side="right")) - 1, 0), int(np.searchsorted(starts, last)))
        near = [i for i in near if lines[i][1] > first]
        if any(lines[i][2] == family for i in near):
            continue
        gone.update(i for i in near if model.same_words(lines[i][2], family, hashes[lines[i][0] : lines[i][1]]))
        same = next((i for i in range(len(joined) - 1, -1, -1) if joined[i][2] == family), None)
        if same is not None and joined[same][1] > first:
            joined[same] = (joined[same][0], last, family, max(chance, joined[same][3]))
        else:
            joined.append((first, last, family, chance))
    return sorted([line for i, line in enumerate(lines) if i not in gone] + joined)


def _hashed(texts: list[str]) -> list[np.ndarray]:
    words = tb.split_words(pa.array(texts, pa.large_string()), SEPARATORS, lower=True)
    return np.split(words.hashes(), np.cumsum(words.counts())[:-1]) if texts else []


def train(other_text: list[str], seed: int = 0) -> LicenceModel:
    """Fits the model on varied notices and on sentences of ``other_text``, and sets its limit on held-out ones."""
    random = np.random.default_rng(seed)
    words, first = split_sentences(pa.array(other_text, pa.large_string()))
    others = np.split(words.hashes(), first[1:]) if len(first) else []
    notices = [(FAMILIES.index(family), hashed) for family, texts in NOTICES.items() for hashed in _hashed(texts)]
    shared = [np.unique(hashed) for _, hashed in notices]
    others = [others[i] for i in random.permutation(len(others))[:SAMPLE_SENTENCES]]
    others = [s for s in others if not any(np.isin(notice, s).mean() >= MIN_SHARED_WORDS for notice in shared)]
    held_out, others = others[::2], others[1::2]

    rows, classes = list(others), [0] * len(others)
    filler = np.concatenate(others) if others else np.arange(1, 1000, dtype=np.uint64)
    for family, notice in notices:
        for _ in range(VARIANTS):
            kept = notice[random.random(len(notice)) > 0.05]
            around = random.choice(filler, random.integers(0, max(SPAN - len(notice), 5) + 1))
            cut = random.integers(0, len(around) + 1)
            rows.append(np.concatenate([around[:cut], kept, around[cut:]]))
            classes.append(family)
        for _ in range(VARIANTS // 4):
            rows.append(random.choice(notice, 2))
            classes.append(0)
    sizes = np.array([len(row) for row in rows])
    filled = np.flatnonzero(sizes)
    sentence = np.repeat(np.arange(len(filled)), sizes[filled])
    number, owner = features(np.concatenate([rows[i] for i in filled]), sentence)
    target = np.eye(len(FAMILIES))[np.array(classes)[filled]]
    balance = (1 / target.sum(axis=0).clip(1))[target.argmax(axis=1)][:, None]
    scale = 1 / np.sqrt(np.bincount(owner, minlength=len(filled)))[:, None]

    order = np.argsort(owner, kind="stable")
    number, owner = number[order], owner[order]
    starts = np.searchsorted(owner, np.arange(len(filled)))
    used, column = np.unique(number, return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    column_starts = np.searchsorted(column[by_column], np.arange(len(used)))
    weights = np.zeros((len(used), len(FAMILIES)))
    for _ in range(STEPS):
        scores = np.add.reduceat(weights[column], starts, axis=0) * scale
        error = (_softmax(scores) - target) * balance * scale
        weights -= RATE * (np.add.reduceat(error[owner[by_column]], column_starts, axis=0) + DECAY * weights)
    table = np.zeros((BUCKETS, len(FAMILIES)), np.float32)
    table[used] = weights
    model = LicenceModel(table, MIN_PROBABILITY, [(family, words) for (family, _), words in zip(notices, shared)])
    held_out = [s for s in held_out if len(s)]
    if held_out:
        hashes, sentence = np.concatenate(held_out), np.repeat(np.arange(len(held_out)), [len(s) for s in held_out])
        best = model.probabilities(hashes, sentence, len(held_out))[:, 1:].max(axis=1)
        model.least = float(np.clip(np.quantile(best, 0.999), MIN_PROBABILITY, MAX_LIMIT))
    return model


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``licences``, its notices in text order.

    Each notice has its ``family``, the model's ``probability``, the number of its ``paragraph`` (first line, from 0) and
    the byte range ``start``-``end`` of its sentence, or of the spans that hold it if it is wrapped over lines. Texts without a notice, null and empty ones have an empty list.
    The model is trained on a sample of at most ``sample_documents`` texts, the same ones for the same table.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    sample = rows.filter("text is not null").orderBy(F.xxhash64("text")).select("text").limit(sample_documents)
    model = docs.sparkSession.sparkContext.broadcast(train([r["text"] for r in sample.collect()]))
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches):
        for batch in tb.slices(batches, "text"):
            words, first = split_sentences(batch.column("text"))
            found = [[] for _ in range(batch.num_rows)]
            if len(first):
                hashes, m = words.hashes(), model.value
                lines = m.notices_in(hashes, first, np.append(first[1:], len(words.starts)))
                for begin, end, family, chance in join_notices(m, hashes, lines, m.notices_in(hashes, *wrapped_spans(words, first))):
                    row = words.row[begin]
                    base, start = words.bounds[row], words.starts[begin]
                    found[row].append({
                        "family": FAMILIES[family], "probability": chance,
                        "paragraph": int((words.data[base:start] == 10).sum()),
                        "start": int(start - base), "end": int(words.ends[end - 1] - base),
                    })
            yield {"key": batch.column("key"), "licences": found}

    notice = "struct<family: string, probability: double, paragraph: long, start: long, end: long>"
    return map_batches(rows, scan, f"key {kind}, licences array<{notice}>").withColumnRenamed("key", key)
