"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams gives every paragraph a probability for each licence family, for
"unknown" (it speaks of terms, but of none of the families) and for "none" (ordinary text).  It is trained on the
notices below, also cut, embedded and mixed, and on a bounded sample of the corpus as ordinary text; its
probabilities are calibrated on variants that it has not seen.  A family is only reported if the paragraph also
holds most of the words of one of the family's notices in order, else the paragraph counts as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual notices by licence family, in lower case.
NOTICES = {
    "Apache-2.0": [
        "licensed under the apache license, version 2.0",
        "you may not use this file except in compliance with the license. you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0",
        "spdx-license-identifier: apache-2.0",
    ],
    "MIT": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "spdx-license-identifier: mit",
    ],
    "BSD": [
        "licensed under the bsd 3-clause license",
        "use of this source code is governed by a bsd-style license",
        "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "GPL-2.0": [
        "licensed under the gnu general public license, version 2",
        "under the terms of the gnu general public license as published by the free software foundation; either version 2 of the license",
    ],
    "GPL-3.0": [
        "this work is licensed under the gnu general public license, version 3",
        "under the terms of the gnu general public license as published by the free software foundation, either version 3 of the license",
    ],
    "LGPL": ["licensed under the gnu lesser general public license", "under the terms of the gnu lesser general public license"],
    "AGPL-3.0": ["licensed under the gnu affero general public license, version 3", "under the terms of the gnu affero general public license"],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license, v. 2.0", "licensed under the mozilla public license 2.0"],
    "CC-BY": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "CC-BY-SA": ["licensed under cc by-sa 4.0", "licensed under a creative commons attribution-sharealike 4.0 international license"],
    "CC-BY-NC": ["licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "CC0": ["released under cc0 1.0 universal", "dedicated to the public domain under the cc0 public domain dedication"],
    "all rights reserved": ["all rights reserved"],
}
#: Sentences about terms that name no family.
OTHER_TERMS = [
    "licensed under the terms of the agreement between the parties",
    "this software is subject to a commercial license, contact the owner for permission",
    "see the license file for the terms of use",
    "use and redistribution are permitted under the terms of our own public license",
    "released under a custom license",
]
UNKNOWN, NONE = "unknown", "none"
WORD = re.compile(r"[a-z]+|[0-9]+")
NGRAMS = 3
#: Words that a notice broken over several lines may have, counting what stands between its own.
SPAN = 40


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _ngrams(tokens: list[str]) -> set[str]:
    return {" ".join(tokens[i : i + n]) for n in range(1, NGRAMS + 1) for i in range(len(tokens) - n + 1)}


def windows(lines: list[list[str]]) -> Iterator[tuple[int, int, list[str]]]:
    """(first line, last line, words) of overlapping windows over lines without an empty one between them.

    Every run of ``SPAN`` words that is broken over lines lies in one of them.  Windows within a line are left out."""
    run: list[tuple[int, str]] = []
    for i, tokens in enumerate([*lines, []]):
        run += [(i, word) for word in tokens]
        if tokens or not run:
            continue
        for at in range(0, max(1, len(run) - SPAN), SPAN):
            part = run[at : at + 2 * SPAN]
            if part[0][0] < part[-1][0]:
                yield part[0][0], part[-1][0], [word for _, word in part]
        run = []


def held_in_order(notice: list[str], tokens: list[str]) -> float:
    """Share of the notice's word pairs that stand in ``tokens`` too."""
    pairs, found = set(zip(notice, notice[1:])), set(zip(tokens, tokens[1:]))
    return len(pairs & found) / len(pairs)


def held_share(name: str, tokens: list[str]) -> float:
    """The largest share of a notice of the family ``name`` that ``tokens`` hold; 0 for other classes."""
    return max((held_in_order(words(n), tokens) for n in NOTICES.get(name, ())), default=0.0)


@dataclass
class LicenseModel:
    classes: list[str]
    features: dict[str, int]  # n-grams of the notices
    weights: np.ndarray  # (features + 1, classes), the last row for no feature at all
    temperature: float
    min_held: float = 0.6

    def places(self, tokens: list[str]) -> set[int]:
        """Features of a paragraph; the words of every feature are features themselves."""
        out, run = {len(self.weights) - 1}, []
        for word in tokens:
            if word not in self.features:
                run = []
                continue
            run = [word, *(f"{before} {word}" for before in run[: NGRAMS - 1])]
            out.update(self.features[g] for g in run if g in self.features)
        return out

    def rows(self, texts: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.weights)))
        for i, tokens in enumerate(texts):
            x[i, list(self.places(tokens))] = 1
        return x

    def notable(self, texts: list[list[str]]) -> np.ndarray:
        """Positions of the paragraphs that are likelier something else than ordinary text."""
        if not texts:
            return np.zeros(0, np.int64)
        places = [self.places(tokens) for tokens in texts]
        starts = np.cumsum([0, *map(len, places[:-1])])
        logits = np.add.reduceat(self.weights[np.fromiter((p for ps in places for p in ps), np.int64)], starts, axis=0)
        return np.flatnonzero(logits.argmax(axis=1) != self.classes.index(NONE))

    def probabilities(self, texts: list[list[str]]) -> np.ndarray:
        return _softmax(self.rows(texts) @ self.weights / self.temperature)

    def classify(self, tokens: list[str]) -> tuple[str, float]:
        """Class of a paragraph after comparison with the notices, and its probability."""
        found = self.probabilities([tokens])[0]
        name, chance = self.classes[found.argmax()], float(found.max())
        if name in NOTICES and held_share(name, tokens) < self.min_held:
            return UNKNOWN, float(found[self.classes.index(UNKNOWN)])
        return name, chance

    def notices(self, lines: list[list[str]]) -> list[tuple[int, str, float]]:
        """(first line, class, probability) of all notices, those broken over several lines included.

        Where notices overlap, the part of one that looks like another gives way to the one held more completely."""
        found = []
        for i in map(int, self.notable(lines)):
            name, chance = self.classify(lines[i])
            if name != NONE:
                found.append((held_share(name, lines[i]), i, i, name, chance))
        wider = list(windows(lines))
        for first, last, tokens in (wider[i] for i in self.notable([w[2] for w in wider])):
            name, chance = self.classify(tokens)
            if name not in NOTICES:
                continue
            share = lambda a, b: held_share(name, [word for line in lines[a : b + 1] for word in line])
            held = share(first, last)
            while first < last and share(first + 1, last) >= held:
                first += 1
            while first < last and share(first, last - 1) >= held:
                last -= 1
            if first < last:
                found.append((held, first, last, name, chance))
        kept: list[tuple[float, int, int, str, float]] = []
        for one in sorted(found, key=lambda f: (-f[0], f[2] - f[1], f[1])):
            if not any(one[1] <= k[2] and k[1] <= one[2] and (one[0] < k[0] or one[3] == k[3]) for k in kept):
                kept.append(one)
        return sorted((first, name, chance) for _, first, _, name, chance in kept)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _variants(rng: np.random.Generator, ordinary: list[list[str]], copies: int) -> list[tuple[list[str], str]]:
    """Notices as they stand in real paragraphs: with words missing, or between ordinary ones."""
    out = [(tokens, NONE) for tokens in ordinary]
    terms = [(words(n), family) for family, notices in NOTICES.items() for n in notices]
    for tokens, family in terms + [(words(n), UNKNOWN) for n in OTHER_TERMS]:
        for i in range(copies):
            kept = [w for w in tokens if i % 2 == 0 or rng.random() > 0.05]
            around = ordinary[rng.integers(len(ordinary))] if ordinary and i % 3 else []
            cut = rng.integers(len(around) + 1)
            out.append((around[:cut][-15:] + kept + around[cut:][:15], family))
    vocabulary = sorted({w for tokens, _ in terms for w in tokens})
    out += [(list(rng.choice(vocabulary, rng.integers(1, 6))), NONE) for _ in range(20 * copies)]
    return out


def train(ordinary: list[str], copies: int = 12, steps: int = 300, seed: int = 5) -> LicenseModel:
    """A classifier from the notices and ordinary paragraphs."""
    rng, plain = np.random.default_rng(seed), [words(p) for p in ordinary]
    features = sorted(set().union(*(_ngrams(words(n)) for ns in [*NOTICES.values(), OTHER_TERMS] for n in ns)))
    classes = [*NOTICES, UNKNOWN, NONE]
    model = LicenseModel(classes, {g: i for i, g in enumerate(features)}, np.zeros((len(features) + 1, len(classes))), 1.0)
    texts, names = zip(*_variants(rng, plain[::2], copies))
    x, y = model.rows(list(texts)), np.eye(len(classes))[[classes.index(n) for n in names]]
    share = 1 / np.maximum(1, y.sum(axis=0))
    cost = (y @ share)[:, None] / len(classes)
    moment = np.zeros_like(model.weights)
    for _ in range(steps):
        moment = 0.9 * moment + x.T @ (cost * (_softmax(x @ model.weights) - y)) + 1e-4 * model.weights
        model.weights -= 0.3 * moment
    texts, names = zip(*_variants(rng, plain[1::2], copies))
    logits, truth = model.rows(list(texts)) @ model.weights, [classes.index(n) for n in names]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    return model


def fit(docs: DataFrame, paragraphs: int = 1000) -> LicenseModel:
    """A classifier with at most ``paragraphs`` corpus paragraphs, picked by a hash, as ordinary text."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(~F.lower("line").rlike(r"licen[cs]|copyright|reserved|©"))
    rows = lines.select(F.xxhash64("line").alias("h"), F.substring("line", 1, 500).alias("line")).orderBy("h", "line").limit(paragraphs).collect()
    return train([r["line"] for r in rows])


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``notices``, an array of (paragraph from 0, licence, probability) of all
    paragraphs with a licence family or unknown terms.  Paragraphs are lines, and a notice broken over several lines
    counts once, at its first line; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("licence", pa.string()), ("probability", pa.float64())]))
        for batch in batches:
            found = []
            for text in batch.column(1):
                notices = model.notices([words(line) for line in (text.as_py() or "").split("\n")])
                found.append([{"paragraph": i, "licence": name, "probability": p} for i, name, p in notices])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "notices"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, notices array<struct<paragraph:int,licence:string,probability:double>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
