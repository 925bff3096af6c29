"""Document quality by attention over passages.

A document is a bag of passages of which only the whole has a label.  Every
passage is encoded, a gated attention layer learns how much each one tells about
the label, and the score comes from the weighted mean of the encodings.  One bad
passage in a long document can therefore decide, without labels for passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.labels import held_out, training_rows
from ridgeline.llm.text import SPACED_WORDS, hash_words, read_table, text_slices

# The model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 10_000
PASSAGE_WORDS = 50
ENCODING = 24
ATTENTION = 12
EPOCHS = 20
LEAST_STEPS = 600
BATCH = 128
LEARNING_RATE = 0.005


def _byte_classes() -> np.ndarray:
    """Each lower-case letter and punctuation mark is a class; capitals, digits, blanks, line ends and the rest are one each."""
    classes = np.zeros(256, np.int64)
    n = 1
    for b in range(0x21, 0x7F):
        char = chr(b)
        if char.isupper() or char.isdigit():
            continue
        classes[b] = n
        n += 1
    for group in (range(0x41, 0x5B), range(0x30, 0x3A), (0x20,), (0x0A,), range(0x80, 0x100)):
        classes[list(group)] = n
        n += 1
    return classes


_CLASSES = _byte_classes()
_N_CLASSES = int(_CLASSES.max()) + 1
FEATURES = _N_CLASSES + 2


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and the first passage of each text; an empty text is one empty passage.

    The features are the square roots of the shares of each byte class, the share
    of distinct words and the mean word length.
    """
    rows, counts = [np.zeros((0, FEATURES), np.float32)], []
    for _, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, SPACED_WORDS)
        sizes = np.diff(words.first)
        parts = np.maximum(1, -(-sizes // PASSAGE_WORDS))
        base = np.concatenate([[0], np.cumsum(parts)])
        text = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.arange(len(text)) - words.first[text]
        part = base[text] + rank // PASSAGE_WORDS
        cuts = np.repeat(offsets[:-1], parts)
        later = (rank % PASSAGE_WORDS == 0) & (rank > 0)
        cuts[part[later]] = words.starts[later]
        lengths = np.diff(np.append(cuts, len(data)))
        cells = np.repeat(np.arange(base[-1]), lengths) * _N_CLASSES + _CLASSES[data]
        shares = np.bincount(cells, minlength=base[-1] * _N_CLASSES).reshape(-1, _N_CLASSES) / np.maximum(lengths, 1)[:, None]
        n_words = np.maximum(np.bincount(part, minlength=base[-1]), 1)
        ordered = np.lexsort((words.hashes, part))
        new = np.ones(len(part), bool)
        new[1:] = (np.diff(part[ordered]) != 0) | (np.diff(words.hashes[ordered].view(np.int64)) != 0)
        distinct = np.bincount(part[ordered][new], minlength=base[-1]) / n_words
        long = np.bincount(part, np.minimum(words.ends - words.starts, 50), base[-1]) / n_words / 10
        rows.append(np.column_stack([np.sqrt(shares), distinct, long]).astype(np.float32))
        counts.append(parts)
    return np.concatenate(rows), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int64)


@arrow_udf(T.BinaryType())
def passage_features(texts: pa.Array) -> pa.Array:
    rows, first = passages(texts)
    return pa.array([rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel(NamedTuple):
    """Parameters of the encoder, the two halves of the gated attention, and the output layer."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for bags of passages; bag ``i`` is ``rows[first[i]:first[i + 1]]``, never empty."""
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ self.encode)
        t, g = np.tanh(h @ self.content), _sigmoid(h @ self.gate)
        logits = (t * g) @ self.attend
        sizes = np.diff(first)
        weight = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first[:-1]), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first[:-1]), sizes)
        bag = np.add.reduceat(weight[:, None] * h, first[:-1], axis=0)
        return {"x": x, "h": h, "t": t, "g": g, "weight": weight, "bag": bag, "score": _sigmoid(bag @ self.output + self.bias)}

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss by encode, content, gate, attend, output and bias."""
        f, sizes = self.forward(rows, first), np.diff(first)
        error = (f["score"] - labels) / len(labels)
        by_bag = np.repeat(error[:, None] * self.output, sizes, axis=0)
        by_weight = (by_bag * f["h"]).sum(axis=1)
        mean = np.add.reduceat(f["weight"] * by_weight, first[:-1])
        by_logit = f["weight"] * (by_weight - np.repeat(mean, sizes))
        by_t = by_logit[:, None] * self.attend * f["g"] * (1 - f["t"] ** 2)
        by_g = by_logit[:, None] * self.attend * f["t"] * f["g"] * (1 - f["g"])
        by_h = f["weight"][:, None] * by_bag + by_t @ self.content.T + by_g @ self.gate.T
        return [
            f["x"].T @ (by_h * (1 - f["h"] ** 2)),
            f["h"].T @ by_t,
            f["h"].T @ by_g,
            (f["t"] * f["g"]).T @ by_logit,
            f["bag"].T @ error,
            np.atleast_1d(error.sum()),
        ]


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> AttentionModel:
    """Fit with Adam.  Without documents every score is 0.5; with one class only, it is near that class."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate([*documents, np.zeros((0, FEATURES), np.float32)]).astype(float)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    shape = {"encode": (FEATURES, ENCODING), "content": (ENCODING, ATTENTION), "gate": (ENCODING, ATTENTION), "attend": (ATTENTION,), "output": (ENCODING,)}
    start = [rng.normal(0, 1 / np.sqrt(s[0]), s) for s in shape.values()]
    mean, scale = (rows.mean(axis=0), rows.std(axis=0) + 0.01) if len(rows) else (np.zeros(FEATURES), np.ones(FEATURES))
    values = [*start, np.array([np.log(rate / (1 - rate))])]
    if not 0 < labels.sum() < len(labels):
        values[4] = np.zeros(ENCODING)
        return AttentionModel(mean, scale, *values)
    first = np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    slopes, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(documents))):
        for batch in np.array_split(rng.permutation(len(documents)), -(-len(documents) // BATCH)):
            picked = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            bags = np.concatenate([[0], np.cumsum(first[batch + 1] - first[batch])])
            step += 1
            for k, g in enumerate(AttentionModel(mean, scale, *values).gradients(rows[picked], bags, labels[batch])):
                g = g + 1e-4 * values[k]
                slopes[k] = 0.9 * slopes[k] + 0.1 * g
                squares[k] = 0.999 * squares[k] + 0.001 * g * g
                values[k] = values[k] - LEARNING_RATE * (slopes[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(mean, scale, *values)


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on the labelled documents that are not held out, ``TRAINING_DOCUMENTS`` of them at most."""
    rows = training_rows(docs, labels, "quality", TRAINING_DOCUMENTS).select(passage_features("text").alias("rows"), "label").toArrow()
    found = sorted(zip(rows.column("rows").to_pylist(), rows.column("label").to_pylist(), strict=True))
    return fit([np.frombuffer(r, np.float32).reshape(-1, FEATURES) for r, _ in found], np.array([label for _, label in found], float))


def quality(model: AttentionModel, text: str = "text") -> Column:
    """The score of a text column, from 0 to 1; null and empty texts are scored as one empty passage."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for a in range(0, len(texts), 500):
            rows, first = passages(texts[a : a + 500])
            out.append(shared.value.forward(rows, first)["score"])
        return pa.array(np.concatenate(out), pa.float64())

    return score.asNondeterministic()(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, and whether its label was kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", quality(train(docs, read_table(spark, folder, "labels"))))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
