"""Extract and load: saved pages become record message files, which are loaded into the dated quotes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.functions.columns import on_utc_days, utc_date
from ridgeline.operators import feed as feed_ops
from ridgeline.plans.common import Inputs
from ridgeline.plans.loading import load_constituents
from ridgeline.session import new_run_dir
from ridgeline.sources import feed as feed_src
from ridgeline.sources.pages import extract_quotes
from ridgeline.sources.store import RunLog, read_or_empty, read_partitions, replace_partitions

# Days that one load covers; a stop repeats at most so many.
DAYS_PER_LOAD = 7


def write_record_files(pages: DataFrame, universe: DataFrame, folder: str) -> None:
    """Write one RECORD message per readable page of a constituent, as text files of JSON lines."""
    quotes = extract_quotes(pages).filter(~F.col("error")).join(universe.select("symbol", "company"), "symbol")
    feed_src.record_lines(quotes.withColumnRenamed("fetched_at", "timestamp")).write.mode("overwrite").text(folder)


def load_record_files(spark: SparkSession, folder: str, universe: DataFrame, table: str, days: list) -> None:
    """Replace the quotes of ``days`` in ``table`` by those in the record files of ``folder``; loading them again changes nothing."""
    records = feed_src.feed_records(feed_src.classify_lines(feed_src.read_line_files(spark, folder)))
    quotes = feed_ops.daily_quotes(records, universe).filter(F.col("updatedat").isin(days))
    replace_partitions(quotes, table, ["updatedat"], spark.createDataFrame([(d,) for d in days], "updatedat date"))


def sync_page_quotes(spark: SparkSession, root: str, constituents_csv: str, store: str | None = None, days_per_load: int = DAYS_PER_LOAD, until=None) -> DataFrame:
    """Bring the stored quotes up to the last day with saved pages and return them.

    The universe comes from the delivered file ``constituents_csv``, the pages from
    ``quote_pages`` of ``root``.  Days are taken in order, ``days_per_load`` at a time, and
    recorded once their quotes are stored.  A call with the same ``store`` goes on after the
    last recorded day, so a stop or a repeated call neither loses nor doubles a quote.
    With ``until``, later days are left for another call.
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "sync_page_quotes")
    universe = load_constituents(spark, root, store=f"{store}/constituents", csv=constituents_csv)
    pages, log, table = inp.raw("quote_pages"), RunLog(spark, f"{store}/_days"), f"{store}/quotes"
    done = set(log.completed())
    days = pages.select(utc_date("fetched_at").alias("day")).distinct().orderBy("day")
    if until is not None:
        days = days.filter(F.col("day") <= F.lit(until).cast("date"))
    pending = [r.day for r in days.collect() if r.day not in done]
    for i in range(0, len(pending), days_per_load):
        load = pending[i : i + days_per_load]
        folder = f"{store}/records/{load[0]}"
        write_record_files(pages.filter(on_utc_days("fetched_at", load)), universe, folder)
        load_record_files(spark, folder, universe, table, load)
        log.record(*load)
    if not done and not pending:
        return read_or_empty(spark, table, schemas.QUOTES)
    return read_partitions(spark, table, schemas.QUOTES, ["updatedat"])
