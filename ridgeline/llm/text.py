"""Vectorised word hashing over Arrow text columns, shared by the corpus operators.

A text's words are the runs of bytes outside a separator class, after A-Z are
lower-cased.  Both classes used here treat every byte of a non-ASCII character
as part of a word, so the UTF-8 bytes can be processed without decoding.  All
hashes are 64-bit polynomials over prefix sums: one pass of array arithmetic
gives the hash of every word, and a second one that of every window of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_IS_ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | (_BYTES >= 0x80)

# Which bytes belong to a word.
SPACED_WORDS = ~_IS_SPACE
ALNUM_WORDS = _IS_ALNUM

# For bytes.translate: lower-case A-Z and turn everything between alphanumeric words into spaces.
ALNUM_TRANSLATION = bytes(int(_LOWER[b]) if _IS_ALNUM[b] else 0x20 for b in range(256))

_CODES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Hashed words of consecutive texts; the words of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name = f"_{name}"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = 1 << (max(n, 2) - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal contents hash equally wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, text offsets) for slices of bounded size; null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hash every word of the texts that lie in ``data`` between consecutive ``offsets``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:] & ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] |= inside[cuts + 1]
    starts = np.flatnonzero(begins[:-1])
    closes = ~inside[1:] & inside[:-1]
    closes[cuts] |= inside[cuts]
    ends = np.flatnonzero(closes)
    hashes = span_hashes(_CODES[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def window_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; windows that run out of their text are 0.

    A text with fewer than ``size`` words gets one window over all of them, at its first word.
    """
    n = len(words.hashes)
    index = np.arange(n)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    last = words.first[1:][text]
    whole = (index == words.first[:-1][text]) & (last - index < size)
    ends = np.where(whole, last, np.minimum(index + size, n))
    hashes = span_hashes(words.hashes, index, ends)
    return np.where(whole | (index + size <= last), np.maximum(hashes, np.uint64(1)), np.uint64(0))
