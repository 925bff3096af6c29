"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for it; the
products of these vectors weigh pairs of terms, so that an insult next to the
mention of a group can count for more than the two words alone.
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
from ridgeline.llm.text import ALNUM_WORDS, hash_words, read_table, spare_name, text_slices

# The model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 12_000
REJECT_SCORE = 0.7

# A term enters the model if this many training documents hold it; the most telling ones are kept.
MIN_DOCUMENTS = 3
MAX_TERMS = 8192
FACTORS = 4
# So many of the most frequent terms that tell nothing alone are tried in pairs.
PAIRED_TERMS = 1024
EPOCHS = 60
BATCH = 256
# Small samples are passed over more often, for this many batches.
LEAST_STEPS = 2500

_FILTER_BITS = 20


@arrow_udf(T.BinaryType())
def distinct_terms(texts: pa.Array) -> pa.Array:
    """Sorted 64-bit hashes of each text's distinct words."""
    out = []
    for _, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, ALNUM_WORDS)
        out += [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return pa.array(out, pa.binary())


class Machine(NamedTuple):
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, columns: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-odds of the rows whose terms are ``columns[first[i]:first[i + 1]]``."""
        return self.bias + _sums(self.weights[columns], first) + _pairs(self.factors[columns], first)[0]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _pairs(vectors: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of all pairwise products of each row's vectors, and the sum of its vectors."""
    total = _sums(vectors, first)
    return 0.5 * (total**2 - _sums(vectors**2, first)).sum(axis=1), total


def _gain(toxic: np.ndarray, counts: np.ndarray, rate: float) -> np.ndarray:
    """Likelihood ratio of the toxic rate among ``counts`` documents against the overall one; 0 for too few documents."""
    with np.errstate(divide="ignore", invalid="ignore"):
        own = toxic / counts
        gain = np.nan_to_num(toxic * np.log(own / rate)) + np.nan_to_num((counts - toxic) * np.log((1 - own) / (1 - rate)))
    return np.where(counts < MIN_DOCUMENTS, 0, gain)


def _telling_pairs(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, known: np.ndarray) -> list[tuple[int, int, int]]:
    """(term, term, 1 if toxic or -1) for frequent terms that tell more together than each alone, best first.

    Terms that are in ``known`` are left out, and each term stands in one pair at most.
    """
    values, counts = np.unique(terms[~np.isin(terms, known)], return_counts=True)
    frequent = np.sort(values[np.argsort(-counts, kind="stable")[:PAIRED_TERMS]])
    if len(frequent) < 2:
        return []
    at = np.minimum(np.searchsorted(frequent, terms), len(frequent) - 1)
    found = frequent[at] == terms
    holds = np.zeros((len(labels), len(frequent)), np.float32)
    holds[rows[found], at[found]] = 1
    both, toxic = holds.T @ holds, holds[labels == 1].T @ holds[labels == 1]
    gain = _gain(toxic, both, labels.mean())
    alone = np.diag(gain)
    more = np.triu(gain - np.maximum(alone[:, None], alone), 1)
    first, second = np.nonzero(more > np.log(len(frequent) ** 2 / 2))
    pairs, taken = [], set()
    for k in np.argsort(-more[first, second], kind="stable"):
        i, j = int(first[k]), int(second[k])
        if not {i, j} & taken:
            taken |= {i, j}
            pairs.append((int(frequent[i]), int(frequent[j]), 1 if toxic[i, j] > labels.mean() * both[i, j] else -1))
    return pairs


def _telling_terms(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms that stand with one label more often than chance explains, given how many terms are tried.

    """
    values, inverse, counts = np.unique(terms, return_inverse=True, return_counts=True)
    toxic = np.bincount(inverse, weights=labels[rows], minlength=len(values))
    gain = _gain(toxic, counts, labels.mean())
    best = np.argsort(-gain, kind="stable")[:MAX_TERMS]
    return np.sort(values[best[gain[best] > np.log(max(2, (counts >= MIN_DOCUMENTS).sum()))]])


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Machine:
    """Fit by mini-batch gradient descent on the logistic loss.

    Without documents every score is 0.5; with one class only, it is near that class.
    """
    n = len(documents)
    rate = (labels.sum() + 1) / (n + 2)
    bias = float(np.log(rate / (1 - rate)))
    lengths = np.array([len(d) for d in documents], np.int64)
    terms = np.concatenate([*documents, np.zeros(0, np.uint64)])
    rows = np.repeat(np.arange(n), lengths)
    known = _telling_terms(terms, rows, labels) if n and 0 < labels.sum() < n else np.zeros(0, np.uint64)
    pairs = _telling_pairs(terms, rows, labels, known) if n and 0 < labels.sum() < n else []
    known = np.union1d(known, np.array([t for pair in pairs for t in pair[:2]], np.uint64))
    rng = np.random.default_rng(seed)
    weights = np.zeros(len(known))
    factors = rng.normal(0, 0.05, (len(known), FACTORS))
    # Terms that tell only together start with a common factor, since their slopes alone would hardly leave 0.
    for k, (one, other, sign) in enumerate(pairs):
        factors[np.searchsorted(known, np.uint64(one)), k % FACTORS] = 1
        factors[np.searchsorted(known, np.uint64(other)), k % FACTORS] = sign
    if not len(known):
        return Machine(known, bias, weights, factors)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    found = known[at] == terms
    columns, first = at[found], np.concatenate([[0], np.cumsum(np.bincount(rows[found], minlength=n))])
    squares = [1e-8, np.full(len(known), 1e-8), np.full(factors.shape, 1e-8)]
    batches = -(-n // BATCH)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches)):
        order = rng.permutation(n)
        for batch in np.array_split(order, batches):
            sizes = first[batch + 1] - first[batch]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            picked = columns[np.repeat(first[batch] - starts[:-1], sizes) + np.arange(starts[-1])]
            vectors = factors[picked]
            pairs, total = _pairs(vectors, starts)
            margin = bias + _sums(weights[picked], starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            each = np.repeat(error, sizes)
            step = np.bincount(picked, each, len(known)) + 1e-5 * weights
            slope = each[:, None] * (np.repeat(total, sizes, axis=0) - vectors)
            bend = np.stack([np.bincount(picked, slope[:, f], len(known)) for f in range(FACTORS)], axis=1) + 1e-3 * factors
            squares[0] += error.sum() ** 2
            squares[1] += step**2
            squares[2] += bend**2
            bias -= 0.2 * error.sum() / np.sqrt(squares[0])
            weights -= 0.2 * step / np.sqrt(squares[1])
            factors -= 0.02 * bend / np.sqrt(squares[2])
    return Machine(known, bias, weights, factors)


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on the labelled documents that are not held out, ``TRAINING_DOCUMENTS`` of them at most."""
    rows = training_rows(docs, labels, "toxic", TRAINING_DOCUMENTS).select(distinct_terms("text").alias("terms"), "label").toArrow()
    documents = [np.frombuffer(t.as_buffer(), np.uint64) for t in rows.column("terms")]
    found = rows.column("label").to_numpy().astype(float)
    order = sorted(range(len(documents)), key=lambda i: (documents[i].tobytes(), found[i]))
    return fit([documents[i] for i in order], found[order])


def toxicity(model: Machine, text: str = "text") -> Column:
    """The score of a text column, from 0 to 1.  Null and empty texts get the score of a text without known terms."""
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        machine: Machine = shared.value
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[machine.terms >> np.uint64(64 - _FILTER_BITS)] = True
        out = [np.zeros(0)]
        for _, data, offsets in text_slices(texts):
            words = hash_words(data, offsets, ALNUM_WORDS)
            near = np.flatnonzero(maybe[words.hashes >> np.uint64(64 - _FILTER_BITS)])
            at = np.searchsorted(machine.terms, words.hashes[near])
            at[at == len(machine.terms)] = 0
            hit = machine.terms[at] == words.hashes[near] if len(near) else np.zeros(0, bool)
            row = np.searchsorted(words.first, near[hit], side="right") - 1
            cells = np.unique(row * max(1, len(machine.terms)) + at[hit])
            first = np.searchsorted(cells, np.arange(len(offsets)) * max(1, len(machine.terms)))
            out.append(machine.margins(cells % max(1, len(machine.terms)), first))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -500, 500))), pa.float64())

    return score.asNondeterministic()(text)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``REJECT_SCORE`` or more; all columns pass through.

    Null and empty texts stay, and repeated rows are judged alike.
    """
    score = spare_name(docs, "score")
    return docs.withColumn(score, toxicity(train(docs, labels))).filter(F.col(score) < REJECT_SCORE).drop(score)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity(train(docs, read_table(spark, folder, "labels"))))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))
