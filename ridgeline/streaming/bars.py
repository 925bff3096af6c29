"""Streaming upsert of vendor bars into the stored clean bar table.

Landed bar rows of accepted symbols are kept, once each, in an append-only
``candidates`` table partitioned by year; the clean table's partitions for
the years a batch touches are recomputed from the candidates with the same
winner rule as the batch cleaning, so late rows for past dates, conflicting
rows and repeats all end as the batch job would leave them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.operators import bars as bar_ops
from ridgeline.sources.store import null_safe_anti_join, path_exists, replace_partitions
from ridgeline.streaming.feed import _run


def read_bar_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DAILY_BARS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def stream_daily_bars_upsert(spark: SparkSession, landing: str, store: str, universe: DataFrame, max_files: int | None = None) -> None:
    """Merge landed vendor bars into ``bars`` keyed by (symbol, trade_date); unknown tickers to ``quarantine``."""
    cand_path, bars_path = f"{store}/candidates", f"{store}/bars"
    known_symbols = universe.select("symbol")
    cols = ["ticker", "symbol", "trade_date", *bar_ops.BAR_VALUES]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = bar_ops.with_symbol(batch).persist()
        unknown = rows.join(known_symbols, "symbol", "left_anti").withColumn("batch_id", F.lit(batch_id))
        replace_partitions(unknown.select(*schemas.DAILY_BARS.fieldNames(), "batch_id"), f"{store}/quarantine", ["batch_id"])
        fresh = rows.join(known_symbols, "symbol", "left_semi").select(*cols).distinct().withColumn("year", F.year("trade_date")).persist()
        years = [r.year for r in fresh.select("year").distinct().collect()]
        if years:
            if path_exists(spark, cand_path):
                stored = spark.read.parquet(cand_path).filter(F.col("year").isin(years))
                fresh_new = null_safe_anti_join(fresh, stored, [*cols, "year"])
            else:
                fresh_new = fresh
            fresh_new.write.mode("append").partitionBy("year").parquet(cand_path)
            touched = spark.read.parquet(cand_path).filter(F.col("year").isin(years))
            winner = F.max(F.struct(*[F.col(c) for c in bar_ops.WINNER_ORDER])).alias("w")
            clean = touched.groupBy("symbol", "trade_date", "year").agg(winner).select(
                "symbol", "trade_date", *[F.col(f"w.{c}").alias(c) for c in bar_ops.BAR_VALUES], "year"
            )
            replace_partitions(clean, bars_path, ["year"])
        fresh.unpersist()
        rows.unpersist()

    _run(read_bar_landing(spark, landing, max_files).writeStream.foreachBatch(merge_batch), f"{store}/_checkpoints/bars")


def stored_bars(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/bars"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.CLEAN_BARS)
    return spark.read.parquet(path).select(*schemas.CLEAN_BARS.fieldNames())
