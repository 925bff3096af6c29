"""Pack documents into training sequences together with their lexical neighbours.

The corpus is tokenized once and dealt over shards, each with a BM25 inverted index
that a task builds.  Every 20th document is a seed: it asks all shards for its best
neighbour, and each document learns which seed it answers best.  A seed is followed
by its neighbours, best first, which greedily fill its window and the next ones; every
document is used once.  A document that does not fit is cut, so only the last window
of a partition has padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.text import read_table
from ridgeline.session import cut_lineage, drop_run_dir, new_run_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens of the documents that a shard's index covers, which one task holds in memory.
SHARD_TOKENS = 8_000_000
# Tokens of a partition of the result; only its last sequence can have padding.
PARTITION_TOKENS = 20_000_000
# Documents whose id is a multiple of this are seeds.
SEED_EVERY = 20
# A seed asks for documents that hold its most telling tokens.
QUERY_TERMS = 16

K1, B = 1.2, 0.75

# The fast encoder recurses over white space, so texts with longer runs of it go to the exact one.
_LONG_BLANK = re.compile(r"\s{100000}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE_FIELDS = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary: its tokenizer definition and the same vocabulary as ranks."""

    definition: str
    ranks: bytes
    special_tokens: tuple[str, ...]

    @classmethod
    def read(cls, folder: str, name: str = "byte_bpe_50k") -> Vocabulary:
        with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as definition, open(os.path.join(folder, f"{name}.tiktoken"), "rb") as ranks:
            text = definition.read()
            return cls(text, ranks.read(), tuple(token["content"] for token in json.loads(text)["added_tokens"]))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from text to token ids, without added special tokens.

        The rank-based encoder gives the ids of the tokenizer definition several
        times faster, but does not know special tokens written out in a text.
        """
        import tiktoken
        from tokenizers import Tokenizer

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

        exact: list[Tokenizer] = []

        def encode(text: str) -> np.ndarray:
            if any(s in text for s in self.special_tokens) or (len(text) > 100_000 and _LONG_BLANK.search(text)):
                exact[:] = exact or [Tokenizer.from_str(self.definition)]
                return np.array(exact[0].encode(text, add_special_tokens=False).ids, np.uint32)
            return np.array(fast.encode_ordinary(text), np.uint32)

        return encode


def _tokenizer(vocabulary) -> Callable:
    """A UDF giving a text's ids as little-endian bytes, their number and the highest."""
    cache: dict[str, Callable] = {}

    @arrow_udf(T.StructType().add("ids", "binary").add("n", "long").add("highest", "integer"))
    def tokenize(texts: pa.Array) -> pa.Array:
        encode = cache.get("encode") or cache.setdefault("encode", vocabulary.value.encoder())
        ids, n, highest = [], [], []
        for text in texts:
            found = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
            highest.append(int(found.max()))
            n.append(len(found))
            ids.append((found.astype("<u2") if highest[-1] < 1 << 16 else found.astype("<u4")).tobytes())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(n, pa.int64()), pa.array(highest, pa.int32())], ["ids", "n", "highest"])

    return tokenize


def _ids(column: pa.Array, sizes: pa.Array) -> list[np.ndarray]:
    """Token ids of each row; two or four bytes each."""
    return [np.frombuffer(x.as_buffer(), "<u2" if len(x.as_buffer()) == 2 * n else "<u4") for x, n in zip(column, sizes.to_pylist(), strict=True)]


class _Distinct:
    """Distinct tokens of documents by a table of marks, which is faster than sorting each document."""

    def __init__(self) -> None:
        self.marks = np.zeros(1 << 16, bool)
        self.rank = np.zeros(1 << 16, np.int64)

    def tokens(self, ids: np.ndarray) -> np.ndarray:
        if ids.itemsize > 2 and ids.max() >= len(self.marks):
            self.marks = np.zeros(int(ids.max()) + 1, bool)
            self.rank = np.zeros(len(self.marks), np.int64)
        self.marks[ids] = True
        found = np.flatnonzero(self.marks)
        self.marks[found] = False
        return found

    def counted(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokens(ids)
        self.rank[found] = np.arange(len(found))
        return found, np.bincount(self.rank[ids])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, distinct = np.zeros(1 << 16, np.int64), _Distinct()
    for batch in batches:
        for ids in _ids(batch.column("ids"), batch.column("n")):
            held = distinct.tokens(ids)
            if held[-1] >= len(counts):
                counts = np.pad(counts, (0, int(held[-1]) + 1))
            counts[held] += 1
    tokens = np.flatnonzero(counts)
    yield pa.record_batch([tokens, counts[tokens]], names=["token", "df"])


def _bm25(idf: np.ndarray, tokens: np.ndarray, counts: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    """Weights of tokens that documents of relative ``length`` hold ``counts`` times."""
    return idf[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length))


def _token_type(idf) -> str:
    return "<u2" if len(idf.value) <= 1 << 16 else "<u4"


def _telling_tokens(idf, mean_length: float) -> Callable:
    """Each document's most telling tokens."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = _Distinct()
        for batch in batches:
            tokens = []
            for ids in _ids(batch.column("ids"), batch.column("n")):
                held, counts = distinct.counted(ids)
                best = np.argsort(-_bm25(idf.value, held, counts, len(ids) / mean_length), kind="stable")[:QUERY_TERMS]
                tokens.append(held[best].astype(_token_type(idf)).tobytes())
            yield pa.record_batch([batch.column("row"), pa.array(tokens, pa.binary())], names=["row", "tokens"])

    return choose


def _asked_counts(idf, asked) -> Callable:
    """Each document's distinct tokens among the ``asked`` ones, and how often it holds them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = _Distinct()
        for batch in batches:
            tokens, counts = [], []
            for ids in _ids(batch.column("ids"), batch.column("n")):
                held, times = distinct.counted(ids)
                wanted = asked.value[held]
                tokens.append(held[wanted].astype(_token_type(idf)).tobytes())
                counts.append(np.minimum(times[wanted], 65535).astype("<u2").tobytes())
            yield pa.record_batch([batch.column("row"), batch.column("n"), pa.array(tokens, pa.binary()), pa.array(counts, pa.binary())], names=["row", "n", "tokens", "counts"])

    return count


class ShardIndex:
    """BM25 inverted index of a shard's documents, which remembers the seed that each one answers best."""

    def __init__(self, documents: list[tuple[int, int, np.ndarray, np.ndarray]], idf: np.ndarray, mean_length: float):
        self.rows, self.sizes = (np.array([d[i] for d in documents], np.int64) for i in (0, 1))
        held = np.array([len(d[2]) for d in documents])
        tokens, counts = (np.concatenate([d[i] for d in documents]) for i in (2, 3))
        order = np.argsort(tokens, kind="stable")
        weights = _bm25(idf, tokens, counts.astype(np.float32), np.repeat(self.sizes / mean_length, held))
        self.holders = np.repeat(np.arange(len(documents)), held)[order]
        self.weights = weights[order]
        self.first = [0, *np.cumsum(np.bincount(tokens, minlength=len(idf))).tolist()]
        self.score = np.zeros(len(documents))
        self.seed = np.full(len(documents), -1)
        self.place = {row: i for i, row in enumerate(self.rows.tolist())}

    def nearest(self, seed: int, tokens: np.ndarray) -> tuple[int, float] | None:
        """The document that answers best to the ``tokens`` of another one, and its score."""
        held = [slice(self.first[t], self.first[t + 1]) for t in tokens.tolist()]
        total = np.bincount(np.concatenate([self.holders[h] for h in held]), np.concatenate([self.weights[h] for h in held]), len(self.rows))
        if seed in self.place:
            total[self.place[seed]] = 0
        better = np.flatnonzero(total > self.score)
        self.score[better] = total[better]
        self.seed[better] = seed
        best = int(total.argmax())
        return (int(self.rows[best]), float(total[best])) if total[best] > 0 else None


_HIT_FIELDS = "row bigint, n bigint, seed bigint, score float"


def _searcher(idf, mean_length: float) -> Callable:
    """Answers the seeds that follow a shard's documents.

    Gives (row, n, seed, score) with the best seed of each document, and without ``n`` each seed's best neighbour.
    """

    def hits(found: list[tuple]) -> pa.RecordBatch:
        row, n, seed, score = zip(*found)
        return pa.record_batch([pa.array(row, pa.int64()), pa.array(n, pa.int64()), pa.array(seed, pa.int64()), pa.array(score, pa.float32())], names=["row", "n", "seed", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, documents, index, found = None, [], None, []
        kind = _token_type(idf)

        def answers() -> Iterator[pa.RecordBatch]:
            own = index or ShardIndex(documents, idf.value, mean_length)
            if found:
                yield hits(found)
            yield pa.record_batch([own.rows, own.sizes, pa.array(own.seed, mask=own.seed < 0), own.score.astype(np.float32)], names=["row", "n", "seed", "score"])

        for batch in batches:
            tokens, counts = batch.column("tokens"), batch.column("counts")
            for i, (own, row, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "row", "n")), strict=True)):
                if own != shard:
                    if documents:
                        yield from answers()
                    shard, documents, index, found = own, [], None, []
                held = np.frombuffer(tokens[i].as_buffer(), kind)
                if n is not None:
                    # Copied, since a batch's memory is only valid until the next one.
                    documents.append((row, n, held.copy(), np.frombuffer(counts[i].as_buffer(), "<u2").copy()))
                elif documents:
                    index = index or ShardIndex(documents, idf.value, mean_length)
                    best = index.nearest(row, held)
                    if best:
                        found.append((best[0], None, row, best[1]))
        if documents:
            yield from answers()

    return search


def seed_hits(tokens: DataFrame, seeds: DataFrame, shards: int, idf, mean_length: float) -> DataFrame:
    """Answers of all ``shards`` to all ``seeds`` (both row, ids, n); see :func:`_searcher`.

    Every seed is compared with all holders of its telling tokens, so this work grows
    with the number of seeds times that of documents.
    """
    spark = tokens.sparkSession
    queries = cut_lineage(seeds.select("row", "ids", "n").mapInArrow(_telling_tokens(idf, mean_length), "row bigint, tokens binary"))
    kind = _token_type(idf)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(idf.value), bool)
        for batch in batches:
            for asked in batch.column("tokens"):
                seen[np.frombuffer(asked.as_buffer(), kind)] = True
        yield pa.record_batch([np.flatnonzero(seen)], names=["token"])

    # At most one row per token of the vocabulary.
    asked = np.zeros(len(idf.value), bool)
    asked[queries.mapInArrow(marks, "token bigint").distinct().toArrow().column("token").to_numpy()] = True
    documents = tokens.select("row", "ids", "n").mapInArrow(_asked_counts(idf, spark.sparkContext.broadcast(asked)), "row bigint, n bigint, tokens binary, counts binary")
    documents = documents.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    everywhere = queries.select("row", "tokens", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    both = documents.unionByName(everywhere, allowMissingColumns=True)
    return both.repartition(shards, "shard").sortWithinPartitions("shard", F.desc_nulls_last("n"), "row").mapInArrow(_searcher(idf, mean_length), _HIT_FIELDS)


def reading_order(hits: DataFrame) -> tuple[DataFrame, list[Column]]:
    """(row and n of all documents, columns to sort them by): each seed, its best neighbour, then what answers it best."""
    best = cut_lineage(hits.filter("n IS NULL").groupBy("seed").agg(F.max_by("row", F.struct("score", "row")).alias("near")))
    # A seed shares the group of its best neighbour: the neighbour itself or, if that is a seed too, the group of its own one.
    is_seed = best.select(F.col("seed").alias("near"), F.lit(True).alias("asks"))
    first = best.join(is_seed, "near", "left").withColumn("group", F.when(F.col("asks"), F.least("seed", "near")).otherwise(F.col("near")))
    via = first.select(F.col("seed").alias("near"), F.col("group").alias("via"))
    groups = cut_lineage(first.select("seed", "near", "asks").join(via, "near", "left").withColumn("group", F.coalesce("via", "near")))
    documents = hits.filter("n IS NOT NULL")
    answered = groups.filter("asks IS NULL").select(F.col("near").alias("row"), F.col("near").alias("own")).distinct()
    own = groups.select(F.col("seed").alias("row"), F.col("group").alias("own")).unionByName(answered)
    placed = documents.join(own, "row", "left").join(groups.select("seed", "group"), "seed", "left")
    order = [F.coalesce("own", "group", "seed", "row"), F.col("own").isNull(), F.coalesce("seed", "row"), F.desc("score"), F.col("row")]
    return placed, order


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each document begins among the tokens of its partition."""
    filled = 0
    for batch in batches:
        ends = filled + np.cumsum(batch.column("n").to_numpy())
        yield pa.record_batch([batch.column("row"), batch.column("place"), ends - batch.column("n").to_numpy()], names=["row", "place", "first"])
        filled = int(ends[-1]) if len(ends) else filled


def _cutter(size: int, with_ids: bool) -> Callable:
    """Cuts each document where a sequence ends."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, first = (batch.column(c).to_numpy() for c in ("n", "first"))
            window = first // size
            pieces = (first + n - 1) // size - window + 1
            document = np.repeat(np.arange(len(n)), pieces)
            nth = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum((window[document] + nth) * size, first[document])
            end = np.minimum((window[document] + nth + 1) * size, (first + n)[document])
            start = begin - first[document]
            ids = _ids(batch.column("ids"), batch.column("n"))
            cuts = [ids[d][a:b].astype("<u4") for d, a, b in zip(document.tolist(), start.tolist(), (start + end - begin).tolist(), strict=True)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(document)),
                "start": start,
                "length": end - begin,
                "ids_crc32": np.array([zlib.crc32(c.tobytes()) for c in cuts], np.int64),
                "doc_tokens": n[document],
                "sequence_id": (batch.column("place").to_numpy() << 32)[document] + window[document] + nth,
                "offset": begin % size,
            }
            if with_ids:
                columns["ids"] = pa.array([c.view(np.int32) for c in cuts], pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    return cut


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    size: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    shard_tokens: int = SHARD_TOKENS,
    partition_tokens: int = PARTITION_TOKENS,
    seed_every: int = SEED_EVERY,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens.

    Each row is ``length`` tokens of document ``doc_id`` from its token ``start``
    on, at ``offset`` of ``sequence_id``; ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers, ``doc_tokens`` the document's length, and ``ids``
    the tokens themselves.  Every document ends with token ``END_OF_DOCUMENT``, so a
    null or empty text is that token alone.  Rows without an id are packed like others
    but are no seeds; repeated rows are documents of their own.  Documents that no seed
    shares a telling token with come in the order of the table.  An empty table gives no
    pieces.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    tokenize = _tokenizer(spark.sparkContext.broadcast(vocabulary))
    tokenized = docs.select("doc_id", tokenize("text").alias("t")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "t.*")
    tokenized.write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.schema(tokenized.schema).parquet(f"{folder}/tokens")
    # All statistics have at most one row per token of the vocabulary.
    counts = tokens.select("ids", "n").mapInArrow(_document_frequencies, "token bigint, df bigint").groupBy("token").agg(F.sum("df").alias("df")).toArrow()
    n, total, highest = tokens.agg(F.count("*"), F.sum("n"), F.max("highest")).first()
    total, mean_length = total or 0, (total or 1) / max(1, n)
    df = np.zeros((highest or 0) + 2)
    df[counts.column("token").to_numpy()] = counts.column("df").to_numpy()
    idf = spark.sparkContext.broadcast(np.log1p((n - df + 0.5) / (df + 0.5)))
    seeds = tokens.filter(F.col("doc_id") % seed_every == 0)
    hits = cut_lineage(seed_hits(tokens, seeds, -(-total // shard_tokens) or 1, idf, mean_length))
    placed, order = reading_order(hits)
    placed = placed.repartitionByRange(-(-total // partition_tokens) or 1, *order).sortWithinPartitions(*order)
    placed = cut_lineage(placed.select("row", "n", F.spark_partition_id().cast("bigint").alias("place")).mapInArrow(_place, "row bigint, place bigint, first bigint"))
    fields = _PIECE_FIELDS + (", ids array<int>" if with_ids else "")
    pieces = cut_lineage(tokens.select("row", "doc_id", "ids", "n").join(placed, "row").drop("row").mapInArrow(_cutter(size, with_ids), fields))
    drop_run_dir(spark, folder)
    return pieces


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, Vocabulary.read(os.environ["TOKENIZER_DIR"]), with_ids=False)
