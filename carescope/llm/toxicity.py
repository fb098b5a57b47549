"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares words by the letter sequences they share, gaps allowed at a price, so ``i.d-i*o_t`` or
``idxiot`` stays close to the plain insult.  Nyström landmarks, words and word stems typical of toxic documents, stand for
the kernel's feature space: a sentence is described by its best match with each landmark.  The machine is trained
on the sentences of labelled documents.  A toxic document need not be toxic throughout, so its sentences count as
toxic only where the machine itself finds them so, in a few passes.  A document scores as its worst sentence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import small_side, work_table

ORDER = 3  # letters in a shared subsequence
DECAY = 0.8  # price of each letter that a subsequence spans
LANDMARKS = 100  # at most; so many stems are typical only where the labels follow something else than insults
HARMLESS = 8
RIDGE = 0.01
POWER = 4  # a power of a kernel is a kernel; it sets close matches apart from vague ones
LONGEST = 24  # longer words are read in overlapping parts
SENTENCE_END = re.compile(r"[.!?]+(?=\s|$)|\n")
SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
SIGNS = re.compile(r"[\W_]+")
GROUP = 48
CACHE = 1_000_000
PASSES = 4
STEM = 8  # longest landmark
CLOSE = 0.4  # match with a landmark that makes a toxic document's sentence toxic at first


def _codes(words: list[str]) -> np.ndarray:
    """(letters, words) of words of one length."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).T


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Subsequence kernel of codes ``a`` (S, 1, N) with ``b`` (T, M, 1 or N), broadcast to (M, N).

    Each pair of equal letters extends every shared subsequence that ends before it in both words, so one
    sum over all earlier pairs for each letter of the subsequence is enough.
    """
    same = (a[:, None] == b[None, :]).astype(np.float32)
    price = np.float32(DECAY) ** (np.arange(len(a))[:, None] + np.arange(len(b))).astype(np.float32)
    part = same * (1 / price)[:, :, None, None]
    for _ in range(ORDER - 1):
        for i in range(1, len(a) - 1):  # running sums in both directions, in place
            part[i] += part[i - 1]
        for i in range(1, len(b) - 1):
            part[:-1, i] += part[:-1, i - 1]
        for i in range(len(a) - 1, 0, -1):
            np.multiply(same[i, 1:], part[i - 1, :-1], out=part[i, 1:])
        part[0], part[:, 0] = 0, 0
    total = price.ravel() @ part.reshape(price.size, -1)
    return total.reshape(part.shape[2:]) * np.float32(DECAY * DECAY)


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel values (words, landmarks), 1 for equal words; words of fewer than ORDER letters have 0."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    width = max(map(len, landmarks))
    marks = np.stack([np.pad(_codes([m])[:, 0], (0, width - len(m))) for m in landmarks], axis=1)[:, :, None]
    own = np.array([_kernel(c[:, :, None], c[:, :, None])[0, 0] for c in (_codes([m]) for m in landmarks)])
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    for length, places in by_length.items():
        for at in range(0, len(places) if length >= ORDER else 0, GROUP):
            pick = places[at : at + GROUP]
            codes = _codes([words[i] for i in pick])[:, None, :]
            norm = np.sqrt(_kernel(codes, codes)[0] * own[:, None])
            out[pick] = ((_kernel(codes, marks) / norm) ** POWER).T
    return out


class Sentences:
    """Landmark matches of sentences, with those of each word computed once."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.matches = np.zeros((1, len(self.landmarks)), np.float32)  # row 0: no letters
        self.used = 1

    def _add(self, rows: np.ndarray) -> int:
        """Append rows of matches and return the place of the first."""
        at, self.used = self.used, self.used + len(rows)
        if self.used > len(self.matches):
            self.matches = np.concatenate([self.matches, np.empty((self.used, len(self.landmarks)), np.float32)])
        self.matches[at : self.used] = rows
        return at

    def _learn(self, words: set[str]) -> None:
        plain = {w: SIGNS.sub("", w) for w in words}
        distinct = list({p for p in plain.values() if ORDER <= len(p) <= LONGEST})
        place = dict(zip(distinct, range(self._add(similarities(distinct, self.landmarks)), self.used)))
        for word, letters in plain.items():
            if len(letters) > LONGEST:
                parts = [letters[i : i + LONGEST] for i in range(0, len(letters) - LONGEST // 2, LONGEST // 2)]
                self.places[word] = self._add(similarities(parts, self.landmarks).max(axis=0, keepdims=True))
            else:
                self.places[word] = place.get(letters, 0)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Matches of all sentences, and the first sentence of each text; every text has at least one."""
        if len(self.places) > CACHE:
            self.clear()
        sentences, firsts = [], []
        for text in texts:
            text = text.lower()
            if SPACED.search(text):
                text = SPACED.sub(lambda m: m[0].replace(" ", ""), text)
            firsts.append(len(sentences))
            sentences += [words for part in SENTENCE_END.split(text) if (words := part.split())] or [[""]]
        if new := {w for words in sentences for w in words} - self.places.keys():
            self._learn(new)
        places = np.fromiter((self.places[w] for words in sentences for w in words), np.int64)
        starts = np.cumsum([0, *map(len, sentences[:-1])])
        out = np.empty((len(sentences), len(self.landmarks)), np.float32)
        cuts = [*range(0, len(sentences), 4096), len(sentences)]
        for a, b in zip(cuts, cuts[1:]):
            end = starts[b] if b < len(starts) else len(places)
            out[a:b] = np.maximum.reduceat(self.matches[places[starts[a] : end]], starts[a:b] - starts[a], axis=0)
        return out, np.array(firsts)


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray  # of the landmark matches
    bias: float
    slope: float  # of the probability in the margin
    shift: float

    def probabilities(self, matches: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        worst = np.maximum.reduceat(matches @ self.weights + self.bias, firsts)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the last one the bias, of a squared-hinge machine, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * RIDGE
    for _ in range(20):
        inside = y * (x @ w) < 1
        part = x[inside]
        new = np.linalg.solve(ridge + part.T @ part, part.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * w)
    return float(w[0]), float(w[1])


def typical_stems(clean: Counter, toxic: Counter, n_clean: int, n_toxic: int) -> dict[str, float]:
    """Stems typical of toxic documents, with a weight that grows with their number and their share of toxic documents.

    ``clean`` and ``toxic`` count the documents that hold a stem.  The evidence (a likelihood ratio) must be so strong that
    chance alone would bring less than one stem of all those tried, so the labels decide how many stems there are.
    """
    stems = [s for s, n in toxic.items() if n > 1]
    held = np.array([[clean[s], toxic[s]] for s in stems], np.float64).reshape(-1, 2)
    docs = np.array([n_clean, n_toxic], np.float64)
    evidence = np.zeros(len(stems))
    for part in (held, docs - held):
        expected = part.sum(axis=1, keepdims=True) * docs / docs.sum()
        evidence += 2 * (part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, expected, 1))).sum(axis=1)
    share = (held + 0.5) / (docs + 1)
    weight = held[:, 1] * np.log(share[:, 1] / share[:, 0])
    return {s: float(w) for s, e, w in zip(stems, evidence, weight) if w > 0 and math.erfc(math.sqrt(max(e, 0) / 2)) / 2 * len(stems) < 1}


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel | None:
    """A model from labelled texts; None unless both labels occur and some word is typical of toxic ones."""
    seen, whole = [Counter(), Counter()], [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        words = {SIGNS.sub("", w)[:STEM] for w in text.lower().split()}
        whole[label].update(words)
        seen[label].update({w[:n] for w in words for n in range(ORDER + 1, len(w) + 1)})
    n_toxic, n_clean = int(toxic.sum()), int((1 - toxic).sum())
    if not n_toxic or not n_clean:
        return None
    weight = typical_stems(*seen, n_clean, n_toxic)
    landmarks: list[str] = []
    for word in sorted(weight, key=lambda w: (-weight[w], -len(w), w)):
        if len(landmarks) < LANDMARKS and not any(m.startswith(word) or word.startswith(m) for m in landmarks):
            landmarks.append(word)
    if not landmarks:
        return None
    n_typical = len(landmarks)
    # Harmless words that look like them are landmarks too, so that the machine can tell them apart.
    alike = [w for w in whole[0] if len(w) >= ORDER and any(m.startswith(w[:5]) for m in landmarks)]
    harmless = [w for w in alike if w not in landmarks and whole[0][w] * n_toxic > whole[1][w] * n_clean]
    landmarks += sorted(harmless, key=lambda w: (-whole[0][w], w))[:HARMLESS]
    matches, firsts = Sentences(landmarks)(texts)
    # Nyström: coordinates in which inner products equal the kernel between landmarks.
    values, axes = np.linalg.eigh(similarities(landmarks, landmarks).astype(np.float64))
    whiten = axes / np.sqrt(np.maximum(values, 1e-3))
    x, owner = matches @ whiten, np.repeat(np.arange(len(texts)), np.diff(firsts, append=len(matches)))
    # Frequent insults with a letter put in are toxic sentences of their own.
    frequent = [m for m in landmarks[:n_typical] if 4 * weight[m] > weight[landmarks[0]]]
    spoilt = [m[:i] + "x" + m[i:] for m in frequent if len(m) > ORDER + 1 for i in range(1, len(m))]
    added = similarities(spoilt, landmarks) @ whiten if spoilt else x[:0]
    best = matches[:, :n_typical].max(axis=1)
    hit = best > CLOSE
    for _ in range(PASSES):
        y = np.where(hit & (toxic[owner] == 1), 1.0, -1.0)
        used = (toxic[owner] == 0) | hit
        w = _svm(np.concatenate([x[used], added]), np.append(y[used], np.ones(len(added))))
        hit = x @ w[:-1] + w[-1] > 0
    worst = np.maximum.reduceat(x @ w[:-1] + w[-1], firsts)
    return ToxicityModel(landmarks, whiten @ w[:-1], float(w[-1]), *_logistic(worst, toxic))


def fit(docs: DataFrame, labels: DataFrame, docs_per_label: int = 1500, max_bytes: int = 64 << 20) -> ToxicityModel | None:
    """A model from at most ``docs_per_label`` documents of each label, picked by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are left out.  Of documents with one id, one text
    counts.  Where the picked texts take more than ``max_bytes``, the longest are left out."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), "toxic").distinct()
    # A share of each label is drawn first, three times what is needed, so that no task ranks a whole label.
    rows = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(2.0**53)
    drawn = F.lit(False)
    for label, count in rows.items():
        drawn |= (F.col("toxic") == label) & (place <= 3 * docs_per_label / count)
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(place, "id"))
    picked = known.where(drawn).withColumn("rank", rank).where(F.col("rank") <= docs_per_label).drop("rank")
    picked = small_side(work_table(picked, "labelled-sample"))
    texts = docs.join(picked, F.col("doc_id") == F.col("id")).where("text is not null").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    texts = work_table(texts, "labelled-texts")
    size = F.sum("size").over(Window.orderBy("size", "id", "toxic"))
    fitting = texts.select("id", "toxic", F.octet_length("text").cast("long").alias("size")).withColumn("total", size)
    fitting = fitting.where(F.col("total") <= max_bytes).select("id", "toxic")
    found = texts.join(F.broadcast(fitting), ["id", "toxic"]).orderBy("id", "toxic").collect()
    return train([r["text"] for r in found], np.array([r["toxic"] for r in found], np.int64)) if found else None


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; 0.0 for all without a model.  A null text is an empty one."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentences = Sentences(model.landmarks)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = model.probabilities(*sentences([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.astype(np.float64))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
