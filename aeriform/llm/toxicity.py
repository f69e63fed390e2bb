"""Toxicity by a support vector machine with a subsequence string kernel.

Two stretches of text are alike when they share letters in the same order,
close together: a feature is four characters within six, weighted down for
each one skipped.  Words that are stretched or have characters put between
their letters so stay like themselves.

The kernel is approximated by landmarks (Nyström): words typical of toxic
and of other documents.  The machine is trained on sentences; since labels
mark documents, a toxic document's most suspicious sentence is its example,
and a clean document's most suspicious one is a counter-example, found anew
in each round.  The trained machine is linear in the features, so its
landmarks fold into one weight for each feature, and scoring costs the same
however many landmarks there are.

A document's score combines its two most suspicious stretches that lie apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriform.llm.common import runs_of

#: Places of a feature's further characters after its first, and its weight.
FEATURES = [(a, b, c, 0.6 ** (c - 3)) for a, b, c in combinations(range(1, 6), 3)]
#: A stretch is all features that start within so many characters.
STRETCH = 6
#: Characters after a text, so that no feature joins two texts.
PAD = 12
CHARS = 1_000_000
#: A typical word is expected less often than this by chance, and at most so many are in exactly the same documents.
CHANCE, CROWD = 0.3, 3

#: 0 for what is no letter, 1 to 26 for a to z in either case, 27 to 30 for other letters' bytes, 31 for digits.
CODE = np.array(
    [ord(chr(b).lower()) - 96 if chr(b).isalpha() and b < 128 else 27 + b % 4 if b >= 128 else 31 if chr(b).isdigit() else 0 for b in range(256)], np.int32
)


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all texts, each after one blank and before ``PAD``, and where each starts."""
    data = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) + 1 + PAD for d in data], np.int64)
    codes = CODE[np.frombuffer(b" " + (b" " * (PAD + 1)).join(data) + b" " * PAD, np.uint8)]
    return codes, np.cumsum(sizes) - sizes


def features(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each shape of feature: the feature that starts at each place, and the shape's weight."""
    n = len(codes) - FEATURES[-1][2]
    pairs = {d: (codes[:-d] << 5) | codes[d:] for d in range(1, 5)}
    for a, b, c, weight in FEATURES:
        yield (pairs[a][:n] << 10) | pairs[c - b][b : b + n], weight


class Machine(NamedTuple):
    weights: np.ndarray  # for each feature
    middle: float  # the score between toxic stretches and others
    document: tuple[float, float, float] = (1.0, 0.0, 0.0)  # weights of a document's two highest scores, and what is added

    def stretches(self, codes: np.ndarray) -> np.ndarray:
        """The score of the stretch that starts at each place."""
        total = np.zeros(len(codes) - FEATURES[-1][2], np.float32)
        for feature, weight in features(codes):
            total += self.weights[feature] * np.float32(weight)
        upto = np.concatenate([[0.0], np.cumsum(total, dtype=np.float64)])
        return upto[STRETCH:] - upto[:-STRETCH]

    def best(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest score of a stretch, and that stretch's codes."""
        scores, codes = [], []
        reach = STRETCH + FEATURES[-1][2]
        for a, b in runs_of(texts, CHARS):
            data, starts = encode(texts[a:b])
            found = self.stretches(data)
            ends = np.append(starts[1:], len(data)) - PAD
            top = np.array([s + int(found[s:e].argmax()) for s, e in zip(starts, ends, strict=True)])
            scores.append(found[top])
            codes.append(np.concatenate([data, np.zeros(reach, np.int32)])[top[:, None] + np.arange(reach)])
        return np.concatenate(scores), np.concatenate(codes)

    def two_highest(self, texts: list[str]) -> np.ndarray:
        """Each text's highest score and that of the best stretch apart from it, from the middle on; a missing one is nothing."""
        rows = []
        reach = STRETCH + FEATURES[-1][2]
        for a, b in runs_of(texts, CHARS):
            data, starts = encode(texts[a:b])
            found = self.stretches(data)
            for s, e in zip(starts, np.append(starts[1:], len(data)) - PAD, strict=True):
                part = found[s:e]
                k = int(part.argmax())
                rest = max(part[: max(0, k - reach)].max(initial=0.0), part[k + reach :].max(initial=0.0))
                rows.append((part[k], rest))
        return np.array(rows) - self.middle

    def probabilities(self, texts: list[str]) -> np.ndarray:
        first, second, more = self.document
        highest = self.two_highest(texts)
        return 1 / (1 + np.exp(-np.clip(5 * (highest @ (first, second) + more), -500, 500)))


def kernel_rows(stretches: np.ndarray, landmarks: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Kernel between stretches (their codes) and landmarks (their features' weights)."""
    result = np.zeros((len(stretches), len(landmarks)), np.float32)
    for i in range(0, len(stretches), 512):
        part = stretches[i : i + 512]
        for start in range(STRETCH):
            for a, b, c, weight in FEATURES:
                feature = (part[:, start] << 15) | (part[:, start + a] << 10) | (part[:, start + b] << 5) | part[:, start + c]
                result[i : i + 512] += np.float32(weight) * landmarks.T[column[feature]]
    return result


def landmark_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's feature weights at unit length, and the column of each feature (the last one for all others)."""
    rows = []
    for word in words:
        held: Counter[int] = Counter()
        codes = encode([word])[0]
        end = len(codes) - PAD
        for feature, weight in features(codes):
            for f in feature[:end]:
                if f & 0x7FFF:  # more than one letter
                    held[int(f)] += weight
        rows.append(held)
    seen = sorted(set().union(*rows))
    column = np.full(1 << 20, len(seen), np.int32)
    column[seen] = np.arange(len(seen))
    table = np.zeros((len(words), len(seen) + 1), np.float32)
    for row, held in zip(table, rows, strict=True):
        row[column[list(held)]] = list(held.values())
        row /= max(np.linalg.norm(row), 1e-9)
    return table, column


def train_linear(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by Newton steps; labels weigh alike in sum."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * cost * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        xa = x[active] * share[active, None]
        new = np.linalg.solve(xa.T @ x[active] + np.eye(len(w)), xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def typical_words(toxic: list[str], clean: list[str], most: int) -> tuple[list[str], list[str]]:
    """Words that set toxic documents apart and the most frequent others.

    Half of the former are in the most toxic documents; each of the rest
    adds the most documents to those before it.  A word sets toxic documents
    apart only if chance would hardly put any of the many words into so many
    of them.  Words in exactly the same documents are likely copied together,
    so a crowd of them counts for nothing.
    """
    words = lambda t: set(re.findall(r"[^\W\d_]{3,}", t.lower()))
    good = Counter(w for t in clean for w in words(t))
    holders: dict[str, set[int]] = {}
    for k, t in enumerate(toxic):
        for w in words(t):
            holders.setdefault(w, set()).add(k)
    rare = {w: h for w, h in holders.items() if len(h) > 1 and good[w] * len(toxic) < 0.1 * len(h) * len(clean)}
    share = len(toxic) / (len(toxic) + len(clean))
    spread = sorted(good[w] + len(holders.get(w, ())) for w in good.keys() | holders.keys())
    crowds = Counter(frozenset(h) for h in rare.values())

    def by_chance(w: str) -> float:
        """At most how many words as frequent as this one would be in so many toxic documents by chance."""
        held, every = len(rare[w]), len(rare[w]) + good[w]
        return (len(spread) - bisect_left(spread, every)) * comb(every, held) * share**held

    rare = {w: h for w, h in rare.items() if by_chance(w) < CHANCE and crowds[frozenset(h)] <= CROWD}
    chosen = sorted(rare, key=lambda w: (-len(rare[w]), w))[: most // 2]
    covered = set().union(*(rare[w] for w in chosen))
    rare = {w: left for w, h in rare.items() if len(left := h - covered) > 1}
    while rare and len(chosen) < most:
        word = min(rare, key=lambda w: (-len(rare[w]), w))
        covered = rare.pop(word)
        chosen.append(word)
        rare = {w: left for w, h in rare.items() if len(left := h - covered) > 1}
    return chosen, [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if w not in chosen][:most]


def fit(toxic: list[str], clean: list[str], landmarks: int = 80, rounds: int = 4) -> Machine | None:
    """Train on documents with and without the label; None without both."""
    bad, good = typical_words(toxic, clean, landmarks) if toxic and clean else ([], [])
    if not bad:
        return None
    table, column = landmark_features(bad + good)
    values, vectors = np.linalg.eigh(table @ table.T + 1e-3 * np.eye(len(table)))
    root = (vectors / np.sqrt(values)) @ vectors.T
    sentences = [[s for t in texts for s in split_sentences(t)] for texts in (toxic, clean)]
    owners = [np.repeat(np.arange(len(texts)), [len(split_sentences(t)) for t in texts]) for texts in (toxic, clean)]
    # At first the typical words are the examples, each with what follows it in some places.
    nothing = Machine(np.zeros(1 << 20, np.float32), 0.0)  # whose best stretch is the first
    examples = nothing.best(bad + [t for w in bad for t in contexts(w, toxic)])[1]
    positive, negative = examples, np.concatenate([nothing.best(good)[1], nothing.best(sentences[1])[1]])
    for _ in range(rounds):
        negative = np.unique(negative, axis=0)
        x = kernel_rows(np.concatenate([positive, negative]), table, column) @ root
        w, bias = train_linear(x, np.repeat([1.0, -1.0], [len(positive), len(negative)]))
        machine = Machine(np.append((root @ w @ table)[:-1], 0).astype(np.float32)[column], -bias)
        found = []
        for texts, owner in zip(sentences, owners, strict=True):
            score, stretch = machine.best(texts)
            order = np.lexsort((-score, owner))
            top = order[np.unique(owner[order], return_index=True)[1]]
            found.append((score[top], stretch[top]))
        # A toxic document without anything suspicious teaches nothing.
        suspicious = found[0][0] > -bias
        positive = np.concatenate([examples, found[0][1][suspicious]])
        negative = np.concatenate([negative, found[1][1]])
    # One stretch can look toxic by chance in a long text; two that do are evidence.
    weights, more = train_linear(machine.two_highest(toxic + clean), np.repeat([1.0, -1.0], [len(toxic), len(clean)]))
    return machine._replace(document=(float(weights[0]), float(weights[1]), more))


def contexts(word: str, texts: list[str], most: int = 12) -> list[str]:
    """Up to ``most`` short excerpts that begin with ``word``."""
    found: list[str] = []
    for text in texts:
        at = text.lower().find(f" {word}")
        if at >= 0:
            found.append(text[at + 1 : at + 31])
        if len(found) == most:
            break
    return found


def split_sentences(text: str) -> list[str]:
    return re.split(r"(?<=[.!?])\s|\n", text)


def training_sample(docs: DataFrame, marks: DataFrame, doc_id: str = "doc_id", text: str = "text", each: int = 1500) -> tuple[list[str], list[str]]:
    """About ``each`` whole documents with label 1 and with label 0, by ``marks`` (``doc_id``, ``label``).

    Labels are drawn first.  So few go to every task that texts stay in place.
    """
    counts = {r["label"]: r["n"] for r in marks.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect() if r["label"] in (0, 1)}
    drawn = marks.sampleBy("label", {k: min(1.0, each / n) for k, n in counts.items()}, seed=23)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    rows = texts.join(F.broadcast(drawn.select("doc_id", "label")), "doc_id").collect()
    return tuple(sorted(r["text"] for r in rows if r["label"] == k) for k in (1, 0))


def toxicity_of(machine: Machine | None, text: Column) -> Column:
    """Score from 0 to 1 for a text column; 0 for a null text or when there was nothing to learn from."""
    if machine is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield pa.array(machine.probabilities(texts) if texts else np.zeros(0), pa.float64())

    return F.coalesce(score(text), F.lit(0.0))
