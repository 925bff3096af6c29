"""Mine phrases whose words stand together more often than their parts suggest.

Phrases grow one word at a time.  The frequent phrases of ``k`` words are ranked by
frequency, and every two of them that overlap in the text in all but one word make
a phrase of ``k + 1`` words.  Tasks count such pairs by rank: pairs of frequent
units fall into few square tiles, which are counted by direct addressing, and all
other tiles as sorted coordinates.  Spark adds up the counts of the tasks, and the
pairs that are frequent are ranked in turn.

Only the ranks of the ``HEAD`` most frequent units and a bit set of fixed size go
to all tasks.  Less frequent units take part under their 64-bit keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.text import SLICE_BYTES, hash_words, mix, read_table, span_hashes, text_slices
from ridgeline.session import cut_lineage

LONGEST = 4
LEAST_COUNT = 30
# A phrase is dropped if a longer one covers this percentage of its occurrences.
COVERED_PCT = 80
PHRASES = 2000
NO_LANG = "und"

# Units whose ranks all tasks hold, and bits of the set that tells which other units may be frequent.
HEAD = 1 << 18
FILTER_BITS = 1 << 26
# Side of a tile, the share of its cells from which it is counted by direct addressing, pairs counted at once and counts kept in memory.
TILE = 512
DENSE = 1 / 8
BUFFER = 1 << 19
HELD = 1 << 20
# Rows of a batch that a task hands to Spark.
BATCH_ROWS = 1 << 16

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, [*b".,;:!?\n\v\f\r"])
_IN_WORD = ~(_ENDS_PIECE | np.isin(_BYTES, [*b" \t"]))


class Units(NamedTuple):
    """Frequent phrases of one length: keys by rank, the same sorted with their ranks, and a bit set over all keys."""

    keys: np.ndarray
    ordered: np.ndarray
    ranks: np.ndarray
    bits: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank or -1, may be frequent) of each key."""
        if not len(self.ordered):
            return np.full(len(keys), -1), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.ordered, keys), len(self.ordered) - 1)
        rank = np.where(self.ordered[at] == keys, self.ranks[at], -1)
        bit = keys & np.uint64(FILTER_BITS - 1)
        held = self.bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
        return rank, held.astype(bool)


def _blocks(texts: pa.Array, overlap: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices as of ``text_slices``, but a long text comes in blocks that share ``overlap`` words."""
    for first, data, offsets in text_slices(texts):
        at, size = 0, SLICE_BYTES
        while len(data) - at > 2 * size:
            inside = _IN_WORD[data[at : at + size]]
            starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
            # The last word may be cut, so it belongs to the next block.
            if inside.any() and len(starts) < overlap + 3:
                size *= 2
                continue
            end = at + (int(starts[-1]) if len(starts) else size)
            yield first, data[at:end], np.array([0, end - at])
            at, size = at + int(starts[-1 - overlap]) if len(starts) else end, SLICE_BYTES
        yield first, data[at:], offsets if at == 0 else np.array([0, len(data) - at])


def _word_keys(hashes: np.ndarray, langs: np.ndarray) -> np.ndarray:
    return mix(hashes ^ langs)


def _phrase_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of phrases; the highest bit tells them from ranks."""
    return span_hashes(words, starts, ends) | np.uint64(1 << 63)


@arrow_udf(T.LongType())
def phrase_key(lang: pa.Array, phrase: pa.Array) -> pa.Array:
    """Key of each lower-cased phrase in the language whose hash is ``lang``."""
    out = []
    langs = lang.to_numpy().view(np.uint64)
    for first, data, offsets in text_slices(phrase):
        words = hash_words(data, offsets, _IN_WORD)
        n = np.diff(words.first)
        keys = _word_keys(words.hashes, np.repeat(langs[first : first + len(n)], n))
        out.append(_phrase_keys(keys, words.first[:-1], words.first[1:]))
    return pa.array(np.concatenate(out or [np.zeros(0, np.uint64)]).view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("lang_key").to_numpy().view(np.uint64)
        for first, data, offsets in _blocks(batch.column("text"), 0):
            words = hash_words(data, offsets, _IN_WORD)
            text = first + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
            _, at, n = np.unique(_word_keys(words.hashes, codes[text]), return_index=True, return_counts=True)
            raw = data.tobytes()
            held = [raw[a:b].lower() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            yield pa.record_batch([batch.column("lang").take(pa.array(text[at])), pa.array(held, pa.binary()).cast(pa.string()), n], names=["lang", "word", "n"])


class PairCounts:
    """Counts pairs of ranks: crowded tiles by direct addressing, the others as sorted coordinates."""

    def __init__(self) -> None:
        self.tiles: dict[int, np.ndarray] = {}
        self.codes: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.buffer: list[np.ndarray] = []
        self.waiting = self.held = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        # A code holds the tile's row and column, then the row and column inside the tile.
        tile = left // TILE * (HEAD // TILE) + right // TILE
        self.buffer.append(tile * TILE**2 + left % TILE * TILE + right % TILE)
        self.waiting += len(left)
        if self.waiting >= BUFFER:
            self.settle()

    def settle(self) -> None:
        codes = np.sort(np.concatenate(self.buffer or [np.zeros(0, np.int64)]))
        self.buffer, self.waiting = [], 0
        tile = codes // TILE**2
        first = np.flatnonzero(np.diff(tile, prepend=-1))
        sizes = np.diff(first, append=len(codes))
        sparse = np.ones(len(codes), bool)
        for a, n in zip(first.tolist(), sizes.tolist(), strict=True):
            own = int(tile[a])
            if own in self.tiles or n >= DENSE * TILE**2:
                cells = np.bincount(codes[a : a + n] - own * TILE**2, minlength=TILE**2)
                self.tiles[own] = self.tiles[own] + cells if own in self.tiles else cells
                sparse[a : a + n] = False
        codes = codes[sparse]
        at = np.flatnonzero(np.diff(codes, prepend=-1))
        self.codes.append(codes[at])
        self.counts.append(np.diff(at, append=len(codes)))
        self.held += len(at)

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(left rank, right rank, count) of all pairs since the last call."""
        self.settle()
        for tile, cells in self.tiles.items():
            at = np.flatnonzero(cells)
            self.codes.append(tile * TILE**2 + at)
            self.counts.append(cells[at])
        codes, counts = np.concatenate(self.codes), np.concatenate(self.counts)
        self.__init__()
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        counts = np.add.reduceat(counts, first) if len(first) else counts
        tile, cell = np.divmod(codes[first], TILE**2)
        return tile // (HEAD // TILE) * TILE + cell // TILE, tile % (HEAD // TILE) * TILE + cell % TILE, counts


def _pair_rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(n), BATCH_ROWS):
        own = slice(i, i + BATCH_ROWS)
        yield pa.record_batch([left[own].view(np.int64), right[own].view(np.int64), n[own].astype(np.int64)], names=["left", "right", "n"])


def _pair_counter(units, size: int) -> Callable:
    """Counts how often two frequent phrases of ``size`` words overlap in all but one word.

    Both are given by rank, which takes little room in a shuffle, or by key if one has no rank.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, pairs = units.value, PairCounts()
        for batch in batches:
            langs = batch.column("lang_key").to_numpy().view(np.uint64)
            for first, data, offsets in _blocks(batch.column("text"), size):
                words = hash_words(data, offsets, _IN_WORD)
                if len(words.hashes) <= size:
                    continue
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
                starts = np.arange(len(text) - size + 1)
                keys = _phrase_keys(_word_keys(words.hashes, langs[first + text]), starts, starts + size)
                rank, frequent = ranked.find(keys)
                piece = np.cumsum(_ENDS_PIECE[data])[words.starts] + text
                together = (piece[:-size] == piece[size:]) & frequent[:-1] & frequent[1:]
                known = together & (rank[:-1] >= 0) & (rank[1:] >= 0)
                pairs.add(rank[:-1][known], rank[1:][known])
                rest = np.flatnonzero(together & ~known)
                if len(rest):
                    left, right = keys[rest], keys[rest + 1]
                    _, at, n = np.unique(mix(left + mix(right)), return_index=True, return_counts=True)
                    yield from _pair_rows(left[at], right[at], n)
                if pairs.held > HELD:
                    yield from _pair_rows(*pairs.take())
        yield from _pair_rows(*pairs.take())

    return count


def _key_of(units) -> Callable:
    """A UDF giving the keys of units that are ranks or keys."""

    @arrow_udf(T.LongType())
    def key(found: pa.Array) -> pa.Array:
        out = found.to_numpy(zero_copy_only=False).copy()
        out[out >= 0] = units.value.keys.view(np.int64)[out[out >= 0]]
        return pa.array(out)

    # Otherwise the filter that a join on the keys implies would be run on every pair before they are added up.
    return key.asNondeterministic()


def _ranked(frequent: DataFrame) -> Units:
    """The lookup tables of frequent phrases; their size does not depend on the number of phrases."""
    head = frequent.orderBy(F.desc("n"), "key").limit(HEAD).select("key").toArrow().column("key").to_numpy().view(np.uint64)
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1)
    blocks = frequent.groupBy(F.bitmap_bucket_number(bit + 1).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")).toArrow()
    bits = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for block, found in zip(blocks.column("block").to_pylist(), blocks.column("bits").to_pylist(), strict=True):
        bits[block - 1] = np.frombuffer(found, np.uint8)
    order = np.argsort(head)
    return Units(head, head[order], order, bits.reshape(-1))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, list[DataFrame]]:
    """(words per language, the frequent phrases of 1 to ``longest`` words).

    Each phrase has its ``key``, ``lang``, ``phrase``, count ``n``, the counts ``heads``
    of its first 1, 2, ... words and ``tails`` of its last ones, and the keys ``left``
    and ``right`` of the phrases it was made of.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit(NO_LANG))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    words = texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = cut_lineage(words)
    none = F.lit(None).cast("bigint")
    frequent = words.filter(F.col("n") >= least).select(
        phrase_key(F.xxhash64("lang"), "word").alias("key"), "lang", F.col("word").alias("phrase"), "n",
        F.array("n").alias("heads"), F.array("n").alias("tails"), none.alias("left"), none.alias("right"),
    )
    levels = [cut_lineage(frequent)]
    for size in range(1, longest):
        units = spark.sparkContext.broadcast(_ranked(levels[-1]))
        pairs = texts.select("lang_key", "text").mapInArrow(_pair_counter(units, size), "left bigint, right bigint, n bigint")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        key_of = _key_of(units)
        pairs = pairs.select(key_of("left").alias("left"), key_of("right").alias("right"), "n")
        left = levels[-1].select(F.col("key").alias("left"), "lang", "phrase", "heads")
        right = levels[-1].select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
        phrase = F.concat_ws(" ", "phrase", "last")
        longer = pairs.join(left, "left").join(right, "right").select(
            phrase_key(F.xxhash64("lang"), phrase).alias("key"), "lang", phrase.alias("phrase"), "n",
            F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails"), "left", "right",
        )
        levels.append(cut_lineage(longer))
        units.unpersist()
    return words.groupBy("lang").agg(F.sum("n").alias("words")), levels


def _weakest_cut(size: int) -> Column:
    """(score, words before the cut, count before, count after) of the cut that scores lowest."""
    exact = lambda c: c.cast("decimal(20,0)")
    cuts = []
    for k in range(1, size):
        before, after = F.col("heads")[k - 1], F.col("tails")[size - k - 1]
        score = _quotient(exact(F.col("n")) * F.lit(2000000), exact(before) + exact(after))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), before.alias("l"), after.alias("r")))
    return F.array_min(F.array(*cuts))


def _quotient(a: Column, b: Column) -> Column:
    return ((a - a % b) / b).cast("bigint")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, covered_pct: int = COVERED_PCT, top: int = PHRASES) -> DataFrame:
    """The ``top`` best phrases of 2 to ``longest`` words of each language, with ``rank`` from 1.

    Texts are split into pieces at punctuation and line ends and into words at
    blanks, with A-Z lower-cased; ``a`` counts a phrase's occurrences within pieces.
    It scores 2,000,000 * a / (l + r) at the cut into two parts (``l`` and ``r``
    occurrences) where this is least.  Phrases with fewer than ``least`` occurrences
    and those that a longer phrase covers to ``covered_pct`` percent are left out.
    ``n`` is the number of words of the language.  Ties go to the more frequent and
    then to the first phrase by code point.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count each time; an empty table gives no phrases.
    """
    totals, levels = frequent_phrases(docs, longest, least)
    found = None
    for size, level in enumerate(levels[1:], 2):
        if size < longest:
            # The longer phrases around a phrase are at most as frequent as those longer by one word.
            wider = levels[size]
            cover = wider.select(F.col("left").alias("key"), F.col("n").alias("cover")).unionByName(wider.select(F.col("right").alias("key"), F.col("n").alias("cover")))
            cover = cover.groupBy("key").agg(F.max("cover").alias("cover"))
            exact = lambda c: F.col(c).cast("decimal(20,0)")
            level = level.join(cover, "key", "left").filter(F.col("cover").isNull() | (exact("cover") * 100 < exact("n") * covered_pct))
        scored = level.select("lang", "phrase", F.col("n").alias("a"), _weakest_cut(size).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        found = scored if found is None else found.unionByName(scored)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
    )


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest multi-word phrases of each language of the corpus."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
