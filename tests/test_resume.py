"""Jobs that go on where an earlier call stopped, and tables that keep only changes."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.plans import feed, sync, weekly
from ridgeline.sources import feed as feed_src
from ridgeline.sources import tables
from ridgeline.streaming import feed as feed_stream
from tests.oracle import compare
from tests.test_streaming import _line

STOP = dt.date(2024, 9, 14)


def same(a, b):
    assert compare([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(a.columns).collect()]) == []


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def later(spark, root, tmp_path_factory):
    """The same tables, but the pages up to the stop no longer have readable text: whoever parses them again gets other quotes."""
    out = str(tmp_path_factory.mktemp("later"))
    for name in ("constituents", "quote_feed"):
        tables.read_input(spark, root, name).write.parquet(f"{out}/{name}.parquet")
    pages = tables.read_quote_pages(spark, root)
    kept = F.when(F.to_date("fetched_at") > F.lit(STOP), F.col("html")).otherwise(F.lit("<p>gone</p>"))
    pages.withColumn("html", kept).write.parquet(f"{out}/quote_pages.parquet")
    return out


def test_weekly_replay_goes_on_after_a_stop(spark, root, later, scratch):
    weekly.weekly_signal_run(spark, root, scratch, until=STOP)
    resumed = weekly.weekly_signal_run(spark, later, scratch)
    same(resumed, weekly.weekly_signal_run(spark, root))


def test_snapshots_merge_into_the_stored_history(spark, root, later, scratch):
    whole = weekly.signal_snapshot(spark, root)
    weekly.signal_snapshot(spark, root, scratch, until=STOP)
    merged = weekly.signal_snapshot(spark, later, scratch)
    same(merged, whole)
    stored = spark.read.parquet(f"{scratch}/signal_history").inputFiles()
    same(weekly.signal_snapshot(spark, later, scratch), whole)
    assert spark.read.parquet(f"{scratch}/signal_history").inputFiles() == stored
    assert spark.read.parquet(f"{scratch}/signal_history").dropna("all", subset=["symbol"]).count() < 3 * whole.count()


def test_fixed_size_list_survives_unreadable_pages(spark, later, tmp_path):
    pages = tables.read_quote_pages(spark, later).withColumn("html", F.lit("<p>nothing</p>"))
    pages.write.parquet(f"{tmp_path}/quote_pages.parquet")
    tables.read_constituents(spark, later).write.parquet(f"{tmp_path}/constituents.parquet")
    assert weekly.fixed_size_rebalance(spark, str(tmp_path)).count() == 0
    assert weekly.signal_report_lines(spark, str(tmp_path)).count() == 0


def _csv(spark, root, folder):
    tables.read_constituents(spark, root).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{folder}/constituents.csv")
    return f"{folder}/constituents.csv"


def test_page_quotes_sync_day_by_day(spark, root, later, scratch):
    csv = _csv(spark, root, scratch)
    sync.sync_page_quotes(spark, root, csv, f"{scratch}/store", days_per_load=5, until=STOP)
    resumed = sync.sync_page_quotes(spark, later, csv, f"{scratch}/store", days_per_load=4)
    published = feed.publish_quote_records(spark, root)
    day = F.to_date("timestamp").alias("updatedat")
    best = published.groupBy("symbol", day).agg(F.max(F.struct("timestamp", "ltp", "yearlyhigh")).alias("q"))
    names = weekly.Inputs(spark, root).universe.select("company", "industry", "symbol")
    expected = best.join(names, "symbol").select("company", "industry", "symbol", "q.ltp", "q.yearlyhigh", "updatedat")
    assert expected.count() > 0
    same(resumed, expected)
    same(sync.sync_page_quotes(spark, later, csv, f"{scratch}/store"), expected)
    # Loading a day's files again changes nothing.
    done = sorted(r.updatedat for r in expected.select("updatedat").distinct().collect())[:5]
    sync.load_record_files(spark, f"{scratch}/store/records/{done[0]}", names, f"{scratch}/store/quotes", done)
    same(sync.sync_page_quotes(spark, later, csv, f"{scratch}/store"), expected)


def test_feed_replay_goes_on_after_a_stop(spark, root, scratch):
    whole = feed.weekly_signal_run_from_feed(spark, root)
    assert whole.count() > 0
    for _ in range(2):
        same(feed.weekly_signal_run_from_feed(spark, root, scratch), whole)


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_lines_are_numbered_over_many_splits(spark, tmp_path, small_splits):
    texts = {"a.jsonl": "".join(f"line {i} {'x' * (i * 7 % 90)}\n" for i in range(1, 200)), "b.jsonl": "one\r\n\r\nthree", "c.jsonl": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    found = feed_src.read_line_files(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 1
    expected = [(name, i, line.rstrip("\r")) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert sorted((r.file_name, r.line_no, r.line) for r in found.collect()) == sorted(expected)


def test_published_files_pass_through_the_stream(spark, root, scratch):
    published = feed.publish_quote_records(spark, root, store=scratch)
    for _ in range(2):
        feed_stream.stream_feed_ingest(spark, f"{scratch}/records", f"{scratch}/store", json_lines=True)
    found = feed_stream.ingested_records(spark, f"{scratch}/store")
    same(found.select("symbol", "timestamp", "ltp", "yearlyhigh"), published)
    assert feed_stream.ingested_rejects(spark, f"{scratch}/store").count() == 0


def test_daily_summary_without_prices(spark, scratch):
    assert feed_stream.current_daily_summary(spark, scratch).columns == ["symbol", "day", "open", "high", "low", "close", "n_records"]


def test_sell_warnings_keep_the_earliest_breach(spark, scratch):
    """Made-up quotes of stocks A, B and C, late ones included, landed in two waves with a restart between them."""
    day = 24 * 60
    waves = [
        [_line("A", 2 * day, 95.0, 100.0), _line("A", 3 * day, 90.0, 100.0), _line("B", 2 * day, 95.01, 100.0), _line("C", day, 1.0, 9.0), _line("A", 9 * day, 99.0, 100.0)],
        [_line("A", day, 94.0, 100.0), _line("A", day, 93.0, 100.0), _line("A", day, 93.0, 101.0), _line("A", 10 * day, 50.0, 100.0), _line("A", 0, 1.0, 100.0), _line("B", 30 * day, 2.0, 3.0)],
    ]
    for i, lines in enumerate(waves):
        rows = [(f"f{i}", n, dt.datetime(2024, 8, 1 + i), line) for n, line in enumerate([*lines, lines[0]], 1)]
        spark.createDataFrame(rows, schemas.QUOTE_FEED).write.mode("append").parquet(f"{scratch}/landing")
        for _ in range(2):
            feed_stream.stream_breaches(spark, f"{scratch}/landing", f"{scratch}/store")
    first, second = dt.date(2024, 7, 1), dt.date(2024, 7, 8)
    held = spark.createDataFrame([("A", first), ("A", second), ("B", first), ("B", second)], "symbol string, run_date date")
    runs = spark.createDataFrame([(first,), (second,)], "run_date date")
    found = {(r.symbol, r.run_date): (r.warned_at.replace(tzinfo=None), r.ltp, r.yearlyhigh) for r in feed_stream.sell_warnings(spark, f"{scratch}/store", held, runs).collect()}
    at = lambda days: dt.datetime(2024, 7, 1, 4) + dt.timedelta(days=days)
    assert found == {
        ("A", first): (at(1), D("93.00"), D("101.00")),
        ("A", second): (at(10), D("50.00"), D("100.00")),
        ("B", second): (at(30), D("2.00"), D("3.00")),
    }
    assert feed_stream.sell_warnings(spark, f"{scratch}/none", held, runs).count() == 0
