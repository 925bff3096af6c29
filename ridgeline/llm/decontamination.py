"""Find benchmark passages in training documents, and remove the spans or the documents.

Every benchmark item is cut into windows of consecutive normalised words.  Their
hashes are broadcast, each document's word windows are scanned against them, and
a hit counts only if the words themselves are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.text import ALNUM_WORDS, hash_words, read_table, spare_name, text_slices, window_hashes
from ridgeline.session import cut_lineage

WINDOW_WORDS = 10
# At most about this many windows (some 30 MB) are broadcast at once; more are scanned for in further passes.
BLOCK_WINDOWS = 200_000

_FILTER_BITS = 20
_SPANS = T.ArrayType(T.StructType().add("first", "long").add("end", "long"))
_HITS = T.StructType().add("n_words", "long").add("spans", _SPANS).add("items", T.ArrayType(T.StringType()))
_HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _words_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)).lower()


@arrow_udf(T.ArrayType(T.StructType().add("hash", "long").add("words", "binary").add("n", "integer")))
def item_windows(texts: pa.Array) -> pa.Array:
    """The windows of each benchmark text: their hash, their words and how many these are."""
    out = []
    for _, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, ALNUM_WORDS)
        hashes = window_hashes(words, WINDOW_WORDS)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            n = min(WINDOW_WORDS, b - a)
            out.append(
                [
                    {"hash": int(hashes[k].astype(np.int64)), "words": _words_of(data, words.starts[k : k + n], words.ends[k : k + n]), "n": int(n)}
                    for k in range(a, b)
                    if hashes[k]
                ]
            )
    return pa.array(out, pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.binary()), ("n", pa.int32())])))


class WindowSet:
    """Benchmark windows by hash, for lookups of whole arrays."""

    def __init__(self, rows: list):
        self.items: dict[tuple[int, bytes], list[str]] = {(r.hash, bytes(r.words)): r.items for r in rows}
        self.lengths = sorted({r.n for r in rows})
        self.hashes = np.unique(np.array([r.hash for r in rows], np.int64).view(np.uint64))
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, windows: np.ndarray) -> np.ndarray:
        near = np.flatnonzero(self.maybe[windows >> np.uint64(64 - _FILTER_BITS)])
        return near[np.isin(windows[near], self.hashes)]


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def _scanner(block) -> Callable:
    """A UDF that adds the hits of one broadcast WindowSet to those found before."""

    @arrow_udf(_HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        windows: WindowSet = block.value
        counts = np.zeros(len(texts), np.int64)
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for top, data, offsets in text_slices(texts):
            words = hash_words(data, offsets, ALNUM_WORDS)
            counts[top : top + len(offsets) - 1] = np.diff(words.first)
            for n in windows.lengths:
                hashes = window_hashes(words, n)
                for k in windows.hits(hashes):
                    text = int(np.searchsorted(words.first, k, side="right")) - 1
                    end = min(k + n, words.first[text + 1])
                    found = windows.items.get((int(hashes[k].astype(np.int64)), _words_of(data, words.starts[k:end], words.ends[k:end])))
                    if found is not None:
                        base = words.first[text]
                        spans.setdefault(top + text, []).append((int(k - base), int(end - base)))
                        items.setdefault(top + text, set()).update(found)
        rows = []
        for i, n in enumerate(counts.tolist()):
            old = before[i].as_py() or {"spans": [], "items": []}
            old_spans = [(s["first"], s["end"]) for s in old["spans"]]
            rows.append({"n_words": n, "spans": _merged(old_spans + spans.get(i, [])), "items": sorted(items.get(i, set()).union(old["items"]))})
        return pa.array(rows, _HITS_ARROW)

    return scan.asNondeterministic()


@arrow_udf(T.StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its ``spans``, which count words."""
    out = texts.to_pylist()
    for top, data, offsets in text_slices(texts):
        words = None
        for i in range(len(offsets) - 1):
            cuts = spans[top + i].as_py()
            if not cuts:
                continue
            words = words or hash_words(data, offsets, ALNUM_WORDS)
            kept, at, base = [], offsets[i], words.first[i]
            for cut in cuts:
                kept.append(data[at : words.starts[base + cut["first"]]].tobytes())
                at = words.ends[base + cut["end"] - 1]
            out[top + i] = b"".join([*kept, data[at : offsets[i + 1]].tobytes()]).decode()
    return pa.array(out, pa.string())


def find_benchmark(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with ``hits``: ``n_words``, the hit ``spans`` (word numbers from 0, end exclusive) and the ``items``.

    A window is ``WINDOW_WORDS`` consecutive words of an item, or all words of a
    shorter item.  Words are alphanumeric runs, A-Z lower-cased.  Null or empty
    texts, on either side, hold no words and hit nothing.  ``items`` names each
    item once, as text, in text order; an item without an id counts for spans but
    is not named.  An existing column ``hits`` is replaced, others pass through.
    """
    spark = docs.sparkSession
    windows = cut_lineage(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.explode(item_windows("text")).alias("w"))
        .groupBy("w.hash", "w.words", "w.n")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    blocks = max(1, -(-windows.count() // block_windows))
    out = docs.withColumn("hits", F.lit(None).cast(_HITS))
    for i in range(blocks):
        if i:
            out = cut_lineage(out)
        rows = windows.filter(F.pmod("hash", F.lit(blocks)) == i).collect()
        out = out.withColumn("hits", _scanner(spark.sparkContext.broadcast(WindowSet(rows)))("text", "hits"))
    return out


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False) -> DataFrame:
    """``docs`` without the documents that hold benchmark text, or without just the spans that do.

    All columns pass through.  Null and empty texts stay, and repeated rows are judged alike.
    """
    own = spare_name(docs, "own_hits")
    renamed = docs.withColumnRenamed("hits", own)
    found = find_benchmark(renamed, benchmark)
    found = found.withColumn("text", without_spans("text", "hits.spans")) if spans_only else found.filter(F.size("hits.spans") == 0)
    return found.drop("hits").withColumnRenamed(own, "hits").select(docs.columns)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark windows, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )
