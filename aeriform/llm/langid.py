"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, gives every position a
probability for each language, and a document gets the mean over its letter
positions.  It is trained in numpy by backpropagation through time on a
bounded sample of labelled documents; whole texts are labelled.

Texts are cut into windows of ``WINDOW`` bytes that run through the network
side by side, so a text of any length costs time in proportion to its bytes
and memory does not depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
#: Windows that run side by side, enough to outweigh the cost of each numpy call.
BLOCK = 2048
UNKNOWN = "und"


class ByteTagger(NamedTuple):
    """Weights; the first axis of ``table``, ``state`` and ``out`` is the reading direction."""

    labels: list[str]
    table: np.ndarray  # (2, 2H, 256): input of both gates for each byte
    state: np.ndarray  # (2, 2H, H): input of both gates from the last state
    out: np.ndarray  # (2, labels, H)
    bias: np.ndarray  # (labels, 1)


#: Bytes that can be part of a letter: ASCII letters and all of multi-byte characters.
LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)], dtype=np.float32)


def read_states(model: ByteTagger, windows: np.ndarray, gates: np.ndarray | None = None) -> np.ndarray:
    """States (T+1, 2, H, B) of both directions; ``gates`` (T, 2, 2H, B) keeps what made them."""
    n, steps = windows.shape
    hidden = model.state.shape[2]
    ahead = np.ascontiguousarray(windows.T, dtype=np.intp)
    states = np.zeros((steps + 1, 2, hidden, n), np.float32)
    gate, size = np.empty((2, 2, 2 * hidden, n), np.float32)
    for t in range(steps):
        if gates is not None:
            gate = gates[t]
        np.take(model.table[0], ahead[t], axis=1, out=gate[0], mode="clip")
        np.take(model.table[1], ahead[-1 - t], axis=1, out=gate[1], mode="clip")
        np.matmul(model.state, states[t], out=size)
        gate += size
        np.abs(gate, out=size)
        size += 1
        gate /= size
        update, new = gate[:, :hidden], states[t + 1]
        update += 1
        update *= 0.5
        np.subtract(gate[:, hidden:], states[t], out=new)
        new *= update
        new += states[t]
    return states


def position_probabilities(model: ByteTagger, states: np.ndarray) -> np.ndarray:
    """Probabilities (T, labels, B) of every position."""
    logits = model.out[0] @ states[1:, 0]
    logits += (model.out[1] @ states[1:, 1])[::-1]
    logits += model.bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def gradients(model: ByteTagger, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over letter positions, in the order of the weights."""
    n, steps = windows.shape
    hidden = model.state.shape[2]
    gates = np.empty((steps, 2, 2 * hidden, n), np.float32)
    states = read_states(model, windows, gates)
    error = position_probabilities(model, states)
    error[:, labels, np.arange(n)] -= 1
    weight = LETTER[windows.T]
    error *= (weight / max(1.0, weight.sum()))[:, None]
    errors = np.stack([error, error[::-1]], axis=1)
    d_out = (errors @ states[1:].swapaxes(2, 3)).sum(axis=0)
    from_out = model.out.swapaxes(1, 2) @ errors
    d_state = np.zeros_like(model.state)
    d_gates = np.empty_like(gates)
    back = np.zeros_like(states[0])
    for t in range(steps - 1, -1, -1):
        back += from_out[t]
        update, new = gates[t][:, :hidden], gates[t][:, hidden:]
        d_gates[t][:, :hidden] = back * (new - states[t]) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
        d_gates[t][:, hidden:] = back * update * (1 - np.abs(new)) ** 2
        d_state += d_gates[t] @ states[t].swapaxes(1, 2)
        back = back * (1 - update) + model.state.swapaxes(1, 2) @ d_gates[t]
    d_table = np.zeros_like(model.table)
    for d, read in enumerate((windows.T, windows.T[::-1])):
        for gate in range(2 * hidden):
            d_table[d, gate] = np.bincount(read.ravel(), d_gates[:, d, gate].ravel(), 256)
    return [d_table, d_state, d_out, error.sum(axis=(0, 2))[:, None]]


def fit(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 160, batch: int = 256, seed: int = 7) -> ByteTagger:
    """Train on labelled texts; windows are drawn evenly from the languages."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    by_label = [np.concatenate([cut_windows(t) for t, x in zip(texts, labels, strict=True) if x == name]) for name in names]
    weights = [
        rng.normal(0, 0.3, (2, 2 * hidden, 256)).astype(np.float32),
        rng.normal(0, 0.2, (2, 2 * hidden, hidden)).astype(np.float32),
        np.zeros((2, len(names), hidden), np.float32),
        np.zeros((len(names), 1), np.float32),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        y = rng.integers(len(names), size=batch)
        x = np.stack([by_label[k][rng.integers(len(by_label[k]))] for k in y])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for w, m, v, g in zip(weights, first, second, gradients(ByteTagger(names, *weights), x, y), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ByteTagger(names, *weights)


def cut_windows(text: str) -> np.ndarray:
    """The text's UTF-8 bytes as rows of ``WINDOW`` bytes, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(rows, WINDOW)


def label_texts(model: ByteTagger, texts: Iterator[str]) -> Iterator[np.ndarray]:
    """Mean language probabilities of each text over its letters (zeros without letters)."""
    waiting: list[tuple[int, np.ndarray]] = []
    sums, letters = np.zeros(len(model.labels)), 0.0

    def flush():
        rows = np.concatenate([w for _, w in waiting])
        probabilities = position_probabilities(model, read_states(model, rows))
        weight = LETTER[rows.T]
        return np.einsum("tlb,tb->bl", probabilities, weight), weight.sum(axis=0)

    def pooled(done: list[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
        nonlocal sums, letters
        by_window, weight = flush()
        at = 0
        for ends, rows in done:
            sums = sums + by_window[at : at + len(rows)].sum(axis=0)
            letters += weight[at : at + len(rows)].sum()
            at += len(rows)
            if ends:
                yield sums / max(letters, 1.0)
                sums, letters = np.zeros(len(model.labels)), 0.0

    held = 0
    for text in texts:
        windows = cut_windows(text)
        while len(windows):
            take = windows[: BLOCK - held]
            windows = windows[len(take) :]
            waiting.append((len(windows) == 0, take))
            held += len(take)
            if held == BLOCK:
                yield from pooled(waiting)
                waiting, held = [], 0
    if waiting:
        yield from pooled(waiting)


def training_sample(docs: DataFrame, text: str = "text", label: str = "lang", per_language: int = 300, chars: int = 2000) -> tuple[list[str], list[str]]:
    """About ``per_language`` labelled excerpts of each language, of at most ``chars`` characters.

    Excerpts start anywhere in the text.  This bounds what training needs
    on the driver whatever the corpus holds.
    """
    usable = docs.select(F.col(text).alias("t"), F.col(label).alias("l")).where(F.col("t").rlike(r"\p{L}") & F.col("l").isNotNull())
    counts = {r["l"]: r["n"] for r in docs.groupBy(F.col(label).alias("l")).agg(F.count(F.lit(1)).alias("n")).collect() if r["l"] is not None}
    drawn = usable.sampleBy("l", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed=11)
    start = F.pmod(F.xxhash64("t"), F.greatest(F.lit(1), F.length("t") - chars)) + 1
    rows = drawn.select(F.substr("t", start.cast("int"), F.lit(chars)).alias("t"), "l").collect()
    rows.sort()
    return [r["t"] for r in rows], [r["l"] for r in rows]


def language_of(model: ByteTagger | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    A null text or one without a letter is ``und`` with score 0; so is
    every text when there was nothing to learn from (``model`` is None).
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = list(label_texts(model, (x or "" for x in map(pa.StringScalar.as_py, batch))))
            table = np.array(rows).reshape(len(rows), len(model.labels))
            best = table.argmax(axis=1) if len(rows) else np.zeros(0, int)
            score = np.clip(table[np.arange(len(rows)), best], 0, 1)
            yield pa.StructArray.from_arrays([pa.array([model.labels[k] for k in best], pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> ByteTagger | None:
    """A tagger learned from the labelled rows of ``docs``; None when there are none."""
    texts, labels = training_sample(docs, text, label)
    return fit(texts, labels) if texts else None
