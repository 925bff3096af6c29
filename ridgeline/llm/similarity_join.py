"""Exact near-duplicate join of documents on word shingles, by parity sketches.

A document is the set of its distinct 5-word shingles, each a 64-bit hash.  Its
sketch cuts the hash space into equal parts and XORs the shingles of each part
into one word.  A shingle that only one of two sets holds changes one word, so
the Hamming distance of two sketches, counted in words, never exceeds the sets'
symmetric difference.  Sets with a Jaccard similarity of 0.8 differ in at most
two ninths of their mean size, and by the pigeonhole principle their sketches
agree in a word if there are more parts than that.  The number of parts is fixed
per size band, documents meet where they share a word, and their shingle sets
are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.text import SPACED_WORDS, hash_words, mix, read_table, spare_name, text_slices, window_hashes
from ridgeline.session import checkpoint_root, cut_lineage

SHINGLE_WORDS = 5
# Two sets link when 100 * |intersection| >= 80 * |union|.
PERCENT = 80
# Sets up to this size are matched on their smallest shingle hashes, since the words of a short sketch are often empty.
SMALL_SET = 64
# Words of a sketch that are matched.  Up to 32 parts all are, so a linked pair shares one.  For longer
# documents the chance that a pair at the very threshold agrees in none of them is below 1e-7.
SKETCH_WORDS = 48
# A group whose sets are compared in one task holds at most this many sets and about this many shingles.
GROUP_SETS = 1000
GROUP_SHINGLES = 500_000

# Stands for the id of documents without one.
NO_ID = (1 << 63) - 1

_MAX_RATIO = 100 / PERCENT


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, SPACED_WORDS)
        windows = window_hashes(words, SHINGLE_WORDS)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            found = windows[a:b]
            yield np.unique(found[found != 0])


def _set_hash(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles), dtype=np.uint64).astype(np.int64))


def _parts_bits(size: float) -> int:
    """log2 of the number of sketch parts for pairs whose larger set has this size."""
    return int(np.ceil(np.log2(np.floor(2 * size * (100 - PERCENT) / (100 + PERCENT)) + 1)))


def _sketch_words(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A key for each non-empty word among the first SKETCH_WORDS of the sketch with 2**bits parts."""
    parts = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    used = int(np.searchsorted(parts, SKETCH_WORDS))
    if not used:
        return np.zeros(0, np.uint64)
    begins = np.flatnonzero(np.diff(parts[:used], prepend=-1))
    words = np.bitwise_xor.reduceat(mix(shingles[:used]), begins)
    return mix(words + (parts[begins] * 64 + bits).astype(np.uint64))


def _match_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which a set shares at least one with every set it links to."""
    n = len(shingles)
    keys = []
    if 0 < n <= SMALL_SET * _MAX_RATIO:
        keys.append(shingles[: n - -(-n * PERCENT // 100) + 1])
    if n > SMALL_SET:
        keys += [_sketch_words(shingles, bits) for bits in range(_parts_bits(n), _parts_bits(n * _MAX_RATIO) + 1)]
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


@arrow_udf(T.StructType().add("n", "long").add("node", "long").add("keys", T.ArrayType(T.LongType())))
def sketch(texts: pa.Array) -> pa.Array:
    """Size and hash of each text's shingle set, and its match keys."""
    sizes, nodes, keys, ends = [], [], [], [0]
    for shingles in _shingle_sets(texts):
        sizes.append(len(shingles))
        nodes.append(_set_hash(shingles))
        keys.append(_match_keys(shingles).view(np.int64))
        ends.append(ends[-1] + len(keys[-1]))
    flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists], ["n", "node", "keys"])


@arrow_udf(T.StructType().add("node", "long").add("shingles", "binary"))
def shingle_set(texts: pa.Array) -> pa.Array:
    sets = list(_shingle_sets(texts))
    return pa.StructArray.from_arrays(
        [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"]
    )


@arrow_udf(T.LongType())
def sketch_node(texts: pa.Array) -> pa.Array:
    """Hash of each text's shingle set; null if it has none."""
    return pa.array([_set_hash(s) if len(s) else None for s in _shingle_sets(texts)], pa.int64())


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first set of its component, by exact comparison of all sets."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([0, 0 if 100 * both >= PERCENT * (sizes.sum() - both) else 1])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, 2_000_000 // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    link = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        lowest = np.where(link, label, len(sets)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each group; the rows of a group follow one another."""
    group, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        first = _linked(sets)
        far = np.flatnonzero(first != np.arange(len(sets)))
        ids = np.array(nodes, np.int64)
        return pa.record_batch([ids[far], ids[first[far]]], names=["a", "b"])

    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("pivot", "i", "j", "node")), strict=True)
        for (*key, node), shingles in zip(keys, batch.column("shingles"), strict=True):
            if key != group:
                if len(sets) > 1:
                    yield links()
                group, nodes, sets = key, [], []
            if node not in nodes[-1:]:
                nodes.append(node)
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
    if len(sets) > 1:
        yield links()


def components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """(node, root) for every node of the ``links`` (a, b); root is the smallest node that links reach.

    Alternates the two star operations: each node hands its larger neighbours, then
    its smaller ones, to its smallest neighbour, until only stars are left.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    for _ in range(rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.withColumn("root", F.col("node")))
        before = state
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``node``, ``root`` and ``component_id``.

    ``node`` is equal for documents of equal shingle sets and ``root`` for those of
    one component.  ``component_id`` is the
    smallest ``doc_id`` that links reach, itself included.  A text of fewer than
    five words has one shingle, its whole word sequence; an empty or null text has
    none and links with nothing.  Documents without an id take part; if none of a
    component has an id, its ``component_id`` is null.  Repeated rows each give a row.
    """
    found = cut_lineage(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    # Equal sets collapse to one node first, so that exact copies meet nowhere.
    nodes = found.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    keys = nodes.select("node", F.explode("keys").alias("key"))
    # All sets that share a key are compared in the group of the key's smallest node.
    # Near copies mostly share their pivots, so a set joins few groups.
    shared = keys.selectExpr("node", "min(node) over (partition by key) AS pivot", "max(node) over (partition by key) AS other")
    grouped = cut_lineage(shared.filter("pivot != other").select("pivot", "node").distinct())
    # Copies collapse before the join, so a set that very many documents share is one row of it.
    sizes = found.filter("n > 0").groupBy("node").agg(F.max("n").alias("n"), F.min("doc_id").alias("doc_id"))
    wanted = cut_lineage(sizes.join(grouped.select("node").distinct(), "node"))
    # Large groups are cut into blocks, and each pair of blocks is one group to compare.
    size = grouped.join(wanted.select("node", "n"), "node").groupBy("pivot").agg(
        F.ceil(F.greatest(F.count("*") * 2 / GROUP_SETS, F.sum("n") * 2 / GROUP_SHINGLES)).alias("blocks")
    )
    size = size.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    spread = (
        grouped.join(size, "pivot")
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .filter("blocks = 1 OR own != other")
        .select("pivot", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    chosen = wanted.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")).distinct()
    sets = (
        docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
        .join(chosen, "doc", "left_semi")
        .select(shingle_set("text").alias("s"))
        .select("s.*")
    )
    links = (
        spread.join(sets, "node")
        .repartition("pivot", "i", "j")
        .sortWithinPartitions("pivot", "i", "j", "node")
        .mapInArrow(_compare, "a bigint, b bigint")
    )
    roots = components(cut_lineage(links))
    members = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    owned = members.join(lowest, "root").select("node", "root", "component_id")
    joined = found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node")).join(owned, "node", "left")
    return joined.select("doc_id", "n_shingles", "node", "root", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component of near duplicates: that of the smallest ``doc_id``.

    Documents without words all stay.  Of rows that share this ``doc_id`` within
    a component, one stays.
    """
    found = near_duplicates(docs)
    first = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "node")
    keep = found.filter("n_shingles > 0").groupBy("root").agg(F.min(first).alias("first")).select("first.*")
    doc, own = spare_name(docs, "doc"), spare_name(docs, "set")
    hashed = docs.withColumns({doc: F.coalesce("doc_id", F.lit(NO_ID)), own: sketch_node("text")})
    hit = hashed.join(keep.select(F.col("doc").alias(doc), F.col("node").alias(own)), [doc, own], "left_semi")
    return hit.dropDuplicates([doc, own]).unionByName(hashed.filter(F.col(own).isNull())).drop(doc, own)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near duplicates that it belongs to."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
