"""Mix sources to target sizes, with weights that change over the training time.

Each source has a schedule of weights over the training time from 0 to 1.  Its
integral is the source's share of the mix, and the part of it up to a time is the
source's demand for words until then.  A source's documents stand in a fixed random
order, which is repeated where the source must be read more than once: a document
that begins after so many words is due when the demand reaches that number.  Sorted
by this position, the documents follow the curriculum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.text import read_table
from ridgeline.session import cut_lineage

# Times a source may be read at most.
PASSES = 3
# Parts of a source whose word counts are summed separately; they bound what one task orders.
SECTIONS = 4096

Schedule = Sequence[tuple[float, float]]
# Weights at times; sources take these in turn.  Their integrals are 5, 2 and 1: broad sources fade out while the strongest grow.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 4.0), (1.0, 6.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)))


def count_words(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """(start, weight there, slope, integral until then, integral until the end) of each stretch of a schedule."""
    times = [t for t, _ in schedule]
    if times[0] != 0 or times[-1] != 1 or any(b <= a for a, b in zip(times, times[1:])) or any(w < 0 for _, w in schedule):
        raise ValueError("a schedule needs weights of at least 0 at ascending times from 0 to 1")
    out, done = [], 0.0
    for (t, w), (end, last) in zip(schedule, schedule[1:]):
        area = (end - t) * (w + last) / 2
        if area:
            out.append((t, w, (last - w) / (end - t), done, done + area))
        done += area
    if not out:
        raise ValueError("a schedule needs a weight above 0")
    return out


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, passes: int = PASSES) -> DataFrame:
    """Add to (source, source_size) each source's ``segments``, ``weight`` and ``target``.

    The sources take the schedules in turn, by code point with null last.  The targets
    share the sum of all sizes by weight; none passes ``passes`` times its source's size,
    and the others take what it leaves by weight.
    """
    segments = [_segments(s) for s in schedules]
    names = ("start", "weight", "slope", "before", "until")
    dealt = F.array(*[F.array(*[F.struct(*[F.lit(v).alias(name) for name, v in zip(names, s)]) for s in own]) for own in segments])
    ranked = sizes.withColumn("turn", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).cast("int"))
    ranked = ranked.withColumn("segments", F.element_at(dealt, F.col("turn") % len(segments) + 1)).withColumn("weight", F.element_at("segments", -1)["until"])
    most = F.col("source_size") * float(passes)
    # If the sources that are full first are held at their limit, the others share the rest at this rate; the true rate is the highest.
    full = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    held = F.coalesce(F.sum(most).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    rate = (F.sum("source_size").over(Window.partitionBy()) - held) / open_weight
    return ranked.withColumn("rate", rate).withColumn("target", F.least(most, F.col("weight") * F.max("rate").over(Window.partitionBy()))).drop("turn", "rate")


def _due(words: Column) -> Column:
    """Training time at which a source's demand reaches ``words``."""
    need = F.coalesce(F.try_divide(words, "target"), F.lit(0.0)) * F.col("weight")
    inside = F.filter("segments", lambda s: s["until"] > need)
    at = F.coalesce(F.get(inside, F.lit(0)), F.element_at("segments", -1))
    area = need - at["before"]
    root = F.sqrt(F.greatest(at["weight"] * at["weight"] + 2 * at["slope"] * area, F.lit(0.0)))
    return F.when(area <= 0, at["start"]).otherwise(F.least(at["start"] + 2 * area / (at["weight"] + root), F.lit(1.0)))


def schedule_documents(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, passes: int = PASSES) -> DataFrame:
    """When each document is read in training, in order of first reading.

    ``docs`` has doc_id, source and ``size``, its words.  Added are ``source_size`` and
    ``target``, both of the source, ``taken``, the document's words that the mix reads,
    repeats counted, and ``readings``: the ``position`` (0 to 1) and ``words`` of each
    reading.  The taken words of a source are its target, rounded; the reading that
    reaches it may end inside a document.

    A null source is a source, a null size is 0, repeated rows are documents of their
    own, and a document without words or beyond its source's target has no readings and
    comes first.  Other columns are dropped.  Equal input gives equal output, however
    it is partitioned.
    """
    shuffled = F.xxhash64("doc_id", "source", "size")
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
    docs = cut_lineage(docs.withColumn("mark", shuffled).withColumn("section", F.pmod("mark", F.lit(SECTIONS))))
    sections = docs.groupBy("source", "section").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, passes)
    sections = sections.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).drop(targets["source"]).drop("words")

    own = Window.partitionBy("source", "section").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("inside", F.coalesce(F.sum("size").over(own), F.lit(0)))
    placed = placed.alias("d").join(sections.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.section") == F.col("s.section")))
    begin = F.col("before") + F.col("inside")
    readings = []
    for i in range(passes):
        first = F.col("source_size") * i + begin
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("bigint") - first))
        readings.append(F.struct(_due(first.cast("double")).alias("position"), words.alias("words")))
    placed = placed.select(
        "d.doc_id", "d.source", "size", "source_size", "target", F.filter(F.array(*readings), lambda r: r["words"] > 0).alias("readings")
    )
    taken = F.aggregate("readings", F.lit(0).cast("bigint"), lambda total, r: total + r["words"])
    placed = placed.withColumn("taken", taken).withColumn("position", F.get("readings", F.lit(0))["position"])
    return placed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").drop("position")


def training_order(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, passes: int = PASSES) -> DataFrame:
    """The texts to read, sorted by ``position``: doc_id, source, text, ``position`` and the ``words`` to take from its start.

    ``docs`` has doc_id, source and text; rows of equal doc_id, source and number of words must be equal.
    """
    docs = docs.select("doc_id", "source", "text", count_words("text").alias("size"))
    read = schedule_documents(docs, schedules, passes).select("doc_id", "source", "size", F.inline("readings"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("doc_id", "source", "size")]
    texts = docs.dropDuplicates(["doc_id", "source", "size"])
    read = read.alias("r").join(texts.alias("d"), same).select("r.doc_id", "r.source", "text", "position", "words")
    return read.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the mix of sources reads, and when."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return schedule_documents(docs).select("doc_id", "size", "source_size", "target", "taken", "readings")
