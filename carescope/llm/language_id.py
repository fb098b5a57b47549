"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every position a probability for each
language; a document's probabilities are the means over all its positions.  It is trained with numpy, by
backpropagation through time, on windows taken from anywhere in a bounded number of labelled documents for each
language.  Texts of any length are read whole, in parts of at most ``PART`` bytes that run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import small_side, work_table

UNDETERMINED = "und"
HIDDEN = 8
PAD = 256  # stands for "no byte": it leaves the state as it is
PART = 192
LANES = 1024
#: Steps in which the share of a language's texts is set, and how many times the wanted number it holds.
DRAWS = 1 << 30
SPARE = 8


@dataclass
class ByteTagger:
    """Parameters: inputs (2, 3H, 257) and states (2, 3H, H) for the two directions, outputs (L, 2H), bias (L, 1)."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def _run(model: ByteTagger, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (T, 2H, lanes) for codes (T, lanes); the second half reads from the end."""
    steps, lanes = codes.shape
    h = np.zeros((2, HIDDEN, lanes), np.float32)
    out = np.empty((steps, 2 * HIDDEN, lanes), np.float32)
    x = np.empty((2, 3 * HIDDEN, lanes), np.float32)
    for t in range(steps):
        np.take(model.inputs[0], codes[t], axis=1, out=x[0], mode="clip")
        np.take(model.inputs[1], codes[-1 - t], axis=1, out=x[1], mode="clip")
        u = model.states @ h
        gates = x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = u[:, 2 * HIDDEN :] * r
        c += x[:, 2 * HIDDEN :]
        np.tanh(c, out=c)
        if trace is not None:
            trace.append((h, u[:, 2 * HIDDEN :], z, r, c))
        h = h + z * (c - h)
        out[t, :HIDDEN], out[-1 - t, HIDDEN:] = h
    return out


def _probabilities(model: ByteTagger, states: np.ndarray) -> np.ndarray:
    """Probabilities (T, L, lanes)."""
    found = model.outputs @ states
    found += model.bias
    found -= found.max(axis=1, keepdims=True)
    np.exp(found, out=found)
    found /= found.sum(axis=1, keepdims=True)
    return found


def _gradients(model: ByteTagger, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, in the order of the parameters."""
    trace: list = []
    states = _run(model, codes, trace)
    real = (codes != PAD)[:, None]
    error = _probabilities(model, states) - np.eye(len(model.languages), dtype=np.float32)[:, labels]
    error *= real / np.float32(real.sum())
    down = model.outputs.T @ error
    d_states, d_sums = np.zeros_like(model.states), np.empty((len(codes), *trace[0][0].shape[:1], 3 * HIDDEN, codes.shape[1]), np.float32)
    carry = np.zeros_like(trace[0][0])
    for t in range(len(codes) - 1, -1, -1):
        h, u, z, r, c = trace[t]
        carry[0] += down[t, :HIDDEN]
        carry[1] += down[-1 - t, HIDDEN:]
        d_c = carry * z * (1 - c * c)
        d_z = carry * (c - h) * z * (1 - z)
        d_r = d_c * u * r * (1 - r)
        d_sums[t] = np.concatenate([d_z, d_r, d_c], axis=1)
        d_u = np.concatenate([d_z, d_r, d_c * r], axis=1)
        d_states += d_u @ h.transpose(0, 2, 1)
        carry = carry * (1 - z) + model.states.transpose(0, 2, 1) @ d_u
    d_inputs = np.zeros_like(model.inputs)
    for way, read in enumerate((codes, codes[::-1])):
        for i in range(3 * HIDDEN):
            d_inputs[way, i] = np.bincount(read.ravel(), d_sums[:, way, i].ravel(), PAD + 1)
    d_inputs[:, :, PAD] = 0
    d_outputs = (error @ states.transpose(0, 2, 1)).sum(axis=0)
    return [d_inputs, d_states, d_outputs, error.sum(axis=(0, 2))[:, None]]


def _windows(texts: list[bytes], length: int) -> np.ndarray:
    codes = np.full((length, len(texts)), PAD, np.int64)
    for i, text in enumerate(texts):
        codes[: len(text), i] = np.frombuffer(text[:length], np.uint8)
    return codes


def train(texts: list[bytes], labels: list[str], length: int = 64, steps: int = 300, batch: int = 256, seed: int = 7) -> ByteTagger:
    """A tagger fitted to short labelled windows of text by Adam."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    shapes = [(2, 3 * HIDDEN, PAD + 1), (2, 3 * HIDDEN, HIDDEN), (len(languages), 2 * HIDDEN), (len(languages), 1)]
    model = ByteTagger(languages, *[rng.normal(0, 0.3, s).astype(np.float32) for s in shapes])
    model.inputs[:, :, PAD] = [-50.0] * HIDDEN + [0.0] * 2 * HIDDEN  # its update gate is shut
    codes, y = _windows(texts, length), np.searchsorted(languages, labels)
    values = [model.inputs, model.states, model.outputs, model.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(y), batch)
        rate = 0.02 * (1 - step / (steps + 1))
        for v, m, s, g in zip(values, first, second, _gradients(model, codes[:, pick], y[pick])):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit(labelled: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 4, length: int = 64) -> ByteTagger | None:
    """A tagger learned from ``text`` and ``lang`` of at most ``docs_per_language`` documents for each language.

    The documents are picked by a hash of their text, so copies count once, and the windows at hashed places of it.
    Before they are ranked, a share of each language's distinct texts is drawn that shrinks as their number grows:
    what is shuffled does not grow with the corpus.  That number is estimated to a few hundredths, and the share
    holds ``SPARE`` times the texts wanted, so no language comes out short, however many copies it has.  Rows with a
    null language or a text without letters are left out; None if no row is left.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    place = lambda i: F.pmod(F.xxhash64(F.lit(i), "order"), F.greatest(F.lit(1), F.char_length("text") - length)).cast("int") + 1
    pieces = F.array(*[F.substr("text", place(i), F.lit(length)) for i in range(windows_per_doc)])
    known = labelled.select("text", "lang", F.xxhash64("text").alias("order")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = small_side(work_table(known.groupBy("lang").agg(F.approx_count_distinct("order").alias("n")), "language-sizes"))
    drawn = F.pmod("order", F.lit(DRAWS)) / DRAWS < F.lit(SPARE * docs_per_language) / F.col("n")
    rows = (
        known.join(sizes, "lang")
        .where(drawn)
        .groupBy("lang", "order")
        .agg(F.first(pieces).alias("pieces"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= docs_per_language)
        .orderBy("lang", "rank")
        .collect()
    )
    texts = [(p.encode(), r["lang"]) for r in rows for p in r["pieces"]]
    return train(*map(list, zip(*texts)), length=length) if texts else None


def document_probabilities(model: ByteTagger, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean position probabilities (documents, languages) of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    sizes = np.diff(offsets)
    parts = -(-sizes // PART)
    owner = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = offsets[owner] + nth * sizes[owner] // parts[owner]
    length = offsets[owner] + (nth + 1) * sizes[owner] // parts[owner] - start
    order = np.argsort(length, kind="stable")
    total = np.zeros((len(sizes), len(model.languages)))
    for at in range(0, len(order), LANES):
        lanes = order[at : at + LANES]
        step = np.arange(length[lanes].max())[:, None]
        real = step < length[lanes]
        codes = np.where(real, data[np.minimum(start[lanes] + step, len(data) - 1)], PAD)
        found = _probabilities(model, _run(model, codes))
        found *= real[:, None]
        np.add.at(total, owner[lanes], found.sum(axis=0).T)
    return total / np.maximum(1, sizes)[:, None]


def identify(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language; columns of these names are
    replaced.  A null text, one without a letter, and any text without a model get ``und`` and 0.0."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"\0", np.uint8)
            found = document_probabilities(model, data, offsets)
            best = found.argmax(axis=1)
            letters = (np.diff(offsets) > 0).tolist()
            langs = pa.array([model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, letters)])
            scores = pa.array(np.where(letters, np.clip(found.max(axis=1), 0, 1), 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], langs, scores], [*batch.schema.names[:-1], "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    columns = [F.col(f"`{c}`") for c in kept]
    names = [f"c{i}" for i in range(len(kept))]
    schema = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept))
    tagged = docs.select(*[c.alias(n) for c, n in zip(columns, names)], lettered.alias("bytes"))
    return tagged.mapInArrow(run, f"{schema}, lang_pred string, score double").toDF(*kept, "lang_pred", "score")
