"""Drop lines that an earlier document already holds.

The keys of all lines seen so far lie in sorted runs, as in a log-structured
merge tree: every new batch of documents is merge-anti-joined with the runs,
and the keys that are new form another run.  When a level holds ``fanout``
runs they are compacted into one run of the next level, so a batch meets only a
logarithmic number of runs.  A run is a bucketed, sorted table: Spark joins it
without moving it again.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.text import read_table, spare_name
from ridgeline.session import checkpoint_root, cut_lineage

MIN_KEY_CHARS = 10
# Documents without an id count as one document that comes after all others.
NO_ID = (1 << 63) - 1


def _line_key(line: bytes) -> bytes | None:
    """128-bit hash of the stripped, A-Z lower-cased line; None if it is too short to matter."""
    key = line.strip(b" \t\n\v\f\r").lower()
    if len(key) < MIN_KEY_CHARS or (len(key) < 4 * MIN_KEY_CHARS and len(key.decode()) < MIN_KEY_CHARS):
        return None
    return xxhash.xxh3_128_digest(key)


def _lines(texts: pa.Array):
    for text in texts.cast(pa.binary()).fill_null(b""):
        yield text.as_py().split(b"\n")


@arrow_udf(T.ArrayType(T.BinaryType()))
def line_keys(texts: pa.Array) -> pa.Array:
    """The distinct keys of each text's lines."""
    return pa.array([list({_line_key(line) for line in lines} - {None}) for lines in _lines(texts)], pa.list_(pa.binary()))


@arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose key is among its ``dropped`` keys."""
    kept, before, after = [], [], []
    for lines, keys in zip(_lines(texts), dropped.to_pylist(), strict=True):
        keys = set(keys or ())
        stay = [line for line in lines if _line_key(line) not in keys] if keys else lines
        kept.append(b"\n".join(stay))
        before.append(len(lines))
        after.append(len(stay))
    counts = pa.array(before, pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), counts, pa.compute.subtract(counts, pa.array(after, pa.int64()))],
        ["text", "n_lines", "n_dropped"],
    )


class LineRuns:
    """Levelled sorted runs of line keys, each key with the document that holds it first.

    ``buckets`` is the number of sorted files of a run; size it so that a bucket
    of the largest run sorts in a task's memory.
    """

    def __init__(self, spark: SparkSession, buckets: int, fanout: int = 4):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.buckets = buckets
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self._prefix = f"line_runs_{uuid.uuid4().hex}"
        self._written = 0

    def tables(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def owners(self) -> DataFrame:
        """(key, doc) of every key seen so far."""
        frames = [self.spark.table(name) for name in self.tables()]
        if not frames:
            return self.spark.createDataFrame([], "key binary, doc bigint")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (key, doc) rows; every document in it must come after those of earlier batches."""
        self._compact()
        new = keys.groupBy("key").agg(F.min("doc").alias("doc"))
        for name in self.tables():
            new = new.join(self.spark.table(name).select("key"), "key", "left_anti")
        self.levels[0].append(self._write(new))

    def drop(self) -> None:
        """Remove the runs that this object wrote."""
        for name in self.tables():
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) < self.fanout:
                continue
            merged = self.spark.table(level[0])
            for name in level[1:]:
                merged = merged.unionByName(self.spark.table(name))
            run = self._write(merged)
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")
            self.levels[i] = []
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(run)

    def _write(self, run: DataFrame) -> str:
        name = f"{self._prefix}_{self._written}"
        self._written += 1
        run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key").format("parquet").saveAsTable(name)
        return name


def _batch_of(doc: Column, bounds: list[int]) -> Column:
    out = F.lit(0)
    for bound in bounds:
        out = out + (doc > bound).cast("int")
    return out


def drop_repeated_lines(docs: DataFrame, batches: int = 4, fanout: int = 2) -> DataFrame:
    """``docs`` without the lines that a document of a smaller ``doc_id`` holds.

    The documents are taken in ``batches`` batches by ascending ``doc_id``.  A
    line's key is the line without surrounding white space, A-Z lower-cased; keys
    under 10 characters are never dropped, and a document keeps its own repeats.
    ``text`` is replaced, ``n_lines`` (before) and ``n_dropped`` are added; columns
    of these names are overwritten, all others pass through.  A null or empty text
    is one empty line.  Rows of equal ``doc_id`` count as one document, rows
    without an id as one document after all others.  An empty table stays empty.
    """
    spark = docs.sparkSession
    doc = F.coalesce(F.col("doc_id"), F.lit(NO_ID))
    owner, dropped, kept = (spare_name(docs, name) for name in ("owner", "dropped", "kept"))
    bounds = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or [] if batches > 1 else []
    keys = cut_lineage(
        docs.select(doc.alias("doc"), F.explode(line_keys("text")).alias("key"))
    ).withColumn("batch", _batch_of(F.col("doc"), sorted(set(bounds))))
    runs = LineRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")), fanout)
    for i in range(len(set(bounds)) + 1):
        runs.add(keys.filter(F.col("batch") == i).select("key", "doc"))
    # A line stays where its key's owner is the document itself.  Joining on both
    # columns spreads a key that very many documents hold over all tasks.
    repeats = cut_lineage(
        keys.select("key", "doc")
        .join(runs.owners(), ["key", "doc"], "left_anti")
        .groupBy(F.col("doc").alias(owner))
        .agg(F.collect_set("key").alias(dropped))
    )
    runs.drop()
    joined = docs.join(repeats, doc == F.col(owner), "left").withColumn(kept, without_lines("text", dropped))
    return joined.withColumns({c: F.col(kept)[c] for c in ("text", "n_lines", "n_dropped")}).drop(owner, dropped, kept)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document holds, and a digest of the text that stays."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
