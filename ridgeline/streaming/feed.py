"""Streaming jobs over the quote feed.

Landing files hold feed lines in the quote-feed table layout (file_name,
line_no, received_at, line) as Parquet.  Each job reads the landing folder as
a file stream, keeps its progress in a checkpoint under ``store``, and writes
every micro-batch idempotently: a batch replayed after a failure overwrites
what the same batch id wrote before, so nothing is lost or doubled across
restarts.  All jobs process what is available and then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ridgeline import schemas
from ridgeline.functions.columns import gap_pct, in_price_band, utc_date, within_pct
from ridgeline.operators import feed as feed_ops
from ridgeline.sources import feed as feed_src
from ridgeline.sources.store import null_safe_anti_join, path_exists, read_or_empty, replace_partitions

SUMMARY_FIELDS = "symbol string, day date, open decimal(18,2), high decimal(18,2), low decimal(18,2), close decimal(18,2), n_records bigint"
ALERT_FIELDS = "symbol string, timestamp timestamp, ltp decimal(18,2), yearlyhigh decimal(18,2), gap_pct double"


def read_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed lines, oldest files first."""
    reader = spark.readStream.schema(schemas.QUOTE_FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ----------------------------------------------------------------------------
# Ingestion
# ----------------------------------------------------------------------------


def read_text_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed text files of JSON lines as a stream; :func:`ridgeline.sources.feed.number_lines` turns a batch into feed lines."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(landing).select(*feed_src.line_columns())


def stream_feed_ingest(spark: SparkSession, landing: str, store: str, max_files: int | None = None, json_lines: bool = False) -> None:
    """Ingest landed feed files: valid records to ``records``, bad lines to ``quarantine``.

    The files are tables of feed lines or, with ``json_lines``, text files of one message per line.

    Each micro-batch writes its own ``batch_id`` partition in both tables with
    overwrite, so a replayed batch replaces its earlier output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = feed_src.number_lines(batch) if json_lines else batch
        # Both tables are written from one judgement, which keeps the text of rejected lines only.
        judged = feed_src.classify_lines(lines).filter("kind != 'skip'").withColumn("line", F.when(F.col("kind") == "reject", F.col("line")))
        judged = judged.drop("bookmark", "message_type").persist()
        replace_partitions(feed_src.feed_records(judged).withColumn("batch_id", F.lit(batch_id)), f"{store}/records", ["batch_id"])
        replace_partitions(feed_src.feed_rejects(judged).withColumn("batch_id", F.lit(batch_id)), f"{store}/quarantine", ["batch_id"])
        judged.unpersist()

    source = read_text_landing if json_lines else read_landing
    _run(source(spark, landing, max_files).writeStream.foreachBatch(write_batch), f"{store}/_checkpoints/ingest")


def ingested_records(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/records", schemas.FEED_RECORDS).select(*schemas.FEED_RECORDS.fieldNames())


def ingested_rejects(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/quarantine", schemas.FEED_REJECTS).select(*schemas.FEED_REJECTS.fieldNames())


# ----------------------------------------------------------------------------
# Latest quote per symbol and live near-high alerts
# ----------------------------------------------------------------------------


def _record_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    return feed_ops.usable_records(feed_src.feed_records(feed_src.classify_lines(read_landing(spark, landing, max_files))))


def near_high_alerts(latest: DataFrame, universe: DataFrame, pct: float = 5) -> DataFrame:
    """Accepted symbols whose latest quote is inside the price band and within ``pct`` of its high."""
    ok = (
        F.col("yearlyhigh").isNotNull()
        & in_price_band("ltp")
        & ((F.col("yearlyhigh") - F.col("ltp")) > 0)
        & within_pct("ltp", "yearlyhigh", pct)
    )
    return latest.join(universe.select("symbol"), "symbol", "left_semi").filter(ok).select(
        "symbol", "timestamp", "ltp", "yearlyhigh", gap_pct().alias("gap_pct")
    )


def stream_latest_quotes(
    spark: SparkSession, landing: str, store: str, universe: DataFrame | None = None, max_files: int | None = None
) -> None:
    """Maintain the latest quote per symbol (and, given a universe, the near-high alerts).

    The per-symbol maximum lives in the streaming state store, updated
    incrementally and emitted in ``update`` mode; each batch merges the
    changed symbols into the ``latest`` table.  A record older than the stored
    one loses the maximum and changes nothing.

    The table keeps two versions in two partitions, which are overwritten in
    turn.  A batch never writes over the version that it reads, so one that is
    repeated after a stop gives the same result.
    """
    records = _record_stream(spark, landing, max_files)
    state = records.groupBy("symbol").agg(F.max(F.struct("timestamp", "ltp", "yearlyhigh", "company")).alias("q"))

    def merge_batch(changed: DataFrame, batch_id: int) -> None:
        updates = changed.select("symbol", "q")
        stored = _latest_versions(spark, store).filter(F.col("batch_id") < batch_id)
        prior = _newest(stored)
        if prior is not None:
            kept = stored.filter(F.col("version") == prior.version).select("symbol", F.struct("timestamp", "ltp", "yearlyhigh", "company").alias("q"))
            updates = kept.unionByName(updates).groupBy("symbol").agg(F.max("q").alias("q"))
        own = {"batch_id": F.lit(batch_id).cast("bigint"), "version": F.lit(0 if prior is None else 1 - prior.version)}
        table = updates.select("symbol", *[F.col(f"q.{c}").alias(c) for c in ("timestamp", "company", "ltp", "yearlyhigh")])
        replace_partitions(table.withColumns(own), f"{store}/latest", ["version"])
        if universe is not None:
            current = _latest_versions(spark, store).filter(F.col("batch_id") == batch_id)
            # A version without alerts still replaces the earlier ones of its partition.
            replace_partitions(near_high_alerts(current, universe).withColumns(own), f"{store}/alerts", ["version"], spark.range(1).select(own["version"].alias("version")))

    _run(state.writeStream.outputMode("update").foreachBatch(merge_batch), f"{store}/_checkpoints/latest")


def _latest_versions(spark: SparkSession, store: str) -> DataFrame:
    """Both stored versions of the latest quotes, each with the ``batch_id`` that wrote it."""
    versioned = StructType([*schemas.LATEST_QUOTES.fields, StructField("batch_id", LongType()), StructField("version", IntegerType())])
    return read_or_empty(spark, f"{store}/latest", versioned)


def _newest(versions: DataFrame) -> Row | None:
    """``batch_id`` and ``version`` of the newest version."""
    return versions.agg(F.max(F.struct("batch_id", "version")).alias("newest")).first().newest


def current_latest_quotes(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete version of the latest-quote table."""
    versions = _latest_versions(spark, store)
    newest = _newest(versions)
    return versions.filter(F.col("batch_id") == F.lit(newest and newest.batch_id)).select(*schemas.LATEST_QUOTES.fieldNames())


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts of the newest version of the latest quotes; none if that version raised none."""
    newest = _newest(_latest_versions(spark, store))
    stored = read_or_empty(spark, f"{store}/alerts", f"{ALERT_FIELDS}, batch_id bigint")
    return stored.filter(F.col("batch_id") == F.lit(newest and newest.batch_id)).drop("batch_id", "version")


# ----------------------------------------------------------------------------
# Daily summary, kept current as late records arrive
# ----------------------------------------------------------------------------


def stream_feed_daily_summary(spark: SparkSession, landing: str, store: str, max_files: int | None = None) -> None:
    """Per symbol and UTC day: open, high, low, close and distinct record count, updated by late records.

    Distinct priced records are appended to ``distinct_records`` (partitioned
    by day) after an anti-join against the stored records of the days the
    batch touches; the summary partitions of those days are then recomputed
    from the stored records.  Replaying a batch finds its records already
    stored and rewrites the same summaries.
    """
    records = _record_stream(spark, landing, max_files).filter(F.col("ltp").isNotNull())
    distinct_path, summary_path = f"{store}/distinct_records", f"{store}/daily_summary"
    cols = list(feed_ops.QUOTE_COLUMNS)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*cols).distinct().withColumn("day", utc_date("timestamp")).persist()
        days = [r.day for r in fresh.select("day").distinct().collect()]
        if days:
            if path_exists(spark, distinct_path):
                stored = spark.read.parquet(distinct_path).filter(F.col("day").isin(days))
                new = null_safe_anti_join(fresh, stored, cols + ["day"])
            else:
                new = fresh
            # Gathered by day first: else every task writes a file for every day, and later batches read them all.
            new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(distinct_path)
            touched = spark.read.parquet(distinct_path).filter(F.col("day").isin(days)).select(*cols)
            replace_partitions(feed_ops.summarize_days(touched).hint("rebalance", "day"), summary_path, ["day"])
        fresh.unpersist()

    _run(records.writeStream.foreachBatch(merge_batch), f"{store}/_checkpoints/daily_summary")


def current_daily_summary(spark: SparkSession, store: str) -> DataFrame:
    """The summaries of all days so far; none if no priced record has arrived."""
    stored = read_or_empty(spark, f"{store}/daily_summary", SUMMARY_FIELDS)
    return stored.select("symbol", "day", "open", "high", "low", "close", "n_records")


# ----------------------------------------------------------------------------
# Sell warnings between weekly runs
# ----------------------------------------------------------------------------


def stream_breaches(spark: SparkSession, landing: str, store: str, max_files: int | None = None, pct: int = 5) -> None:
    """Keep, per symbol and UTC day, the first record that lies ``pct`` percent or more below its 52-week high.

    First is by the record's own time, so a late record may replace a later one.  What
    is kept does not depend on who holds the symbol: :func:`sell_warnings` looks that up,
    also for a list that is only drawn up after the records have passed.
    """
    records = _record_stream(spark, landing, max_files).filter((F.col("yearlyhigh") - F.col("ltp")) * 100 >= F.col("yearlyhigh") * pct)
    first = F.min(F.struct("timestamp", "ltp", (-F.col("yearlyhigh")).alias("below"))).alias("first")
    state = records.groupBy("symbol", utc_date("timestamp").alias("day")).agg(first)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop overwrites its own partition.
        replace_partitions(changed.select("symbol", "day", "first.*").withColumn("batch_id", F.lit(batch_id)), f"{store}/breaches", ["batch_id"])

    _run(state.writeStream.outputMode("update").foreachBatch(write_batch), f"{store}/_checkpoints/breaches")


def sell_warnings(spark: SparkSession, store: str, holdings: DataFrame, runs: DataFrame) -> DataFrame:
    """The first breach of each holding while it was watched.

    ``holdings`` has the ``symbol`` of every stock held from a ``run_date`` on, and ``runs``
    all run dates.  A holding is watched from the day after its run to the day of the
    next one, after the last run without end.  A recovery does not withdraw a warning.
    """
    breaches = read_or_empty(spark, f"{store}/breaches", "symbol string, day date, timestamp timestamp, ltp decimal(18,2), below decimal(18,2)")
    # One row per run date, so the ordered window is small.
    periods = runs.select("run_date").distinct().withColumn("until", F.lead("run_date").over(Window.orderBy("run_date")))
    watched = holdings.select("symbol", "run_date").distinct().join(periods, "run_date")
    inside = (F.col("day") > F.col("run_date")) & (F.col("until").isNull() | (F.col("day") <= F.col("until")))
    first = F.min(F.struct("timestamp", "ltp", "below")).alias("first")
    return breaches.join(watched, "symbol").filter(inside).groupBy("symbol", "run_date").agg(first).select(
        "symbol", "run_date", F.col("first.timestamp").alias("warned_at"), "first.ltp", (-F.col("first.below")).cast(schemas.PRICE).alias("yearlyhigh")
    )
