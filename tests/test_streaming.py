"""Streaming jobs over landing files written by the test, restarted between waves."""

import datetime as dt
import json
from decimal import Decimal as D

from ridgeline import schemas
from ridgeline.operators import bars as bar_ops
from ridgeline.operators import feed as feed_ops
from ridgeline.sources import feed as feed_src
from ridgeline.streaming import bars as bar_stream
from ridgeline.streaming import feed as feed_stream
from tests.oracle import compare

T0 = dt.datetime(2024, 7, 1, 4, 0)


def _line(sym, minutes, ltp, high=110.0, company="Made-up Co"):
    ts = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return json.dumps({"type": "RECORD", "stream": "momentum_stream",
                       "record": {"company": company, "timestamp": ts, "symbol": sym, "ltp": ltp, "yearlyhigh": high}})


# Made-up landing files: file 2 carries a late record for B, a redelivered line, an extra field and a truncated line.
FILE1 = [_line("A", 360, 100.0), _line("B", 360, 50.0, 52.0), _line("C", 100, 30.0)]
FILE2 = [_line("A", 420, 101.0), _line("B", 300, 49.0, 52.0), FILE1[2],
         json.dumps({"type": "RECORD", "stream": "momentum_stream", "record": {"symbol": "A", "ltp": 1, "venue": "x"}}),
         '{"type": "RECORD", "stream": "momentum_str', _line("C", 1500, 31.0)]


def _frame(spark, name, lines, hour):
    rows = [(name, i + 1, T0 + dt.timedelta(hours=hour, seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.QUOTE_FEED)


def _land_and_stream(spark, scratch, run):
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    frames = [_frame(spark, "f1.jsonl", FILE1, 0), _frame(spark, "f2.jsonl", FILE2, 30)]
    for f in frames:
        f.coalesce(1).write.mode("append").parquet(landing)
        run(landing, store)
        run(landing, store)
    return store, frames[0].unionByName(frames[1])


def test_ingest_exactly_once(spark, scratch):
    store, lines = _land_and_stream(spark, scratch, lambda l, s: feed_stream.stream_feed_ingest(spark, l, s))
    judged = feed_src.classify_lines(lines)
    assert compare([tuple(r) for r in feed_stream.ingested_records(spark, store).collect()],
                   [tuple(r) for r in feed_src.feed_records(judged).collect()]) == []
    rejects = {(r.line_no, r.reason) for r in feed_stream.ingested_rejects(spark, store).collect()}
    assert rejects == {(4, "extra_field"), (5, "unparseable")}


def test_latest_quotes_and_alerts(spark, scratch):
    universe = spark.createDataFrame([("A",), ("B",)], "symbol string")
    store, lines = _land_and_stream(spark, scratch, lambda l, s: feed_stream.stream_latest_quotes(spark, l, s, universe))
    batch = feed_ops.latest_quotes(feed_src.feed_records(feed_src.classify_lines(lines)))
    assert compare([tuple(r) for r in feed_stream.current_latest_quotes(spark, store).collect()],
                   [tuple(r) for r in batch.collect()]) == []
    latest = {r.symbol: str(r.ltp) for r in feed_stream.current_latest_quotes(spark, store).collect()}
    assert latest == {"A": "101.00", "B": "50.00", "C": "31.00"}
    alerts = {r.symbol for r in feed_stream.current_alerts(spark, store).collect()}
    assert alerts == {"B"}


def test_latest_quotes_keep_two_versions(spark, scratch):
    universe = spark.createDataFrame([("A",)], "symbol string")
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    alerts = []
    for wave, price in enumerate([109.0, 50.0, 108.0, 51.0]):
        _frame(spark, f"{wave}.jsonl", [_line("A", wave, price), _line(f"S{wave}", wave, price)], wave).coalesce(1).write.mode("append").parquet(landing)
        feed_stream.stream_latest_quotes(spark, landing, store, universe)
        alerts.append([r.symbol for r in feed_stream.current_alerts(spark, store).collect()])
        assert feed_stream.current_alerts(spark, store).columns == ["symbol", "timestamp", "ltp", "yearlyhigh", "gap_pct"]
    assert alerts == [["A"], [], ["A"], []]
    stored = spark.read.parquet(f"{store}/latest")
    assert sorted(r["count"] for r in stored.groupBy("version").count().collect()) == [4, 5]
    assert {r.symbol for r in feed_stream.current_latest_quotes(spark, store).collect()} == {"A", "S0", "S1", "S2", "S3"}


def test_daily_summary_counts_late_records(spark, scratch):
    store, lines = _land_and_stream(spark, scratch, lambda l, s: feed_stream.stream_feed_daily_summary(spark, l, s))
    batch = feed_ops.daily_summary(feed_src.feed_records(feed_src.classify_lines(lines)))
    got = [tuple(r) for r in feed_stream.current_daily_summary(spark, store).collect()]
    assert compare(got, [tuple(r) for r in batch.collect()]) == []
    b = [r for r in feed_stream.current_daily_summary(spark, store).collect() if r.symbol == "B"][0]
    assert (str(b.open), str(b.close), b.n_records) == ("49.00", "50.00", 2)


def test_distinct_records_are_gathered_by_day(spark, scratch):
    lines = [_line(f"S{i}", 360 + i, 100.0) for i in range(40)]
    _frame(spark, "f1.jsonl", lines, 0).write.parquet(f"{scratch}/landing")
    feed_stream.stream_feed_daily_summary(spark, f"{scratch}/landing", f"{scratch}/store")
    stored = spark.read.parquet(f"{scratch}/store/distinct_records")
    assert stored.count() == 40 and len(stored.inputFiles()) == 1


def test_bar_upsert_matches_batch(spark, scratch):
    universe = spark.createDataFrame([("AAA",)], "symbol string")
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    waves = [
        [("AAA.NS", d1, D("1"), D("2"), D("1"), D("1.5"), 10), ("ZZZ.NS", d1, D("1"), D("1"), D("1"), D("1"), 1)],
        [("AAA.NS", d1, D("1"), D("2"), D("1"), D("1.7"), None), ("AAA.NS", d2, None, None, None, None, None),
         ("AAA.NS", d1, D("1"), D("2"), D("1"), D("1.5"), 10)],
    ]
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    everything = []
    for rows in waves:
        everything += rows
        spark.createDataFrame(rows, schemas.DAILY_BARS).coalesce(1).write.mode("append").parquet(landing)
        bar_stream.stream_daily_bars_upsert(spark, landing, store, universe)
    expected = bar_ops.clean_bars(spark.createDataFrame(everything, schemas.DAILY_BARS), universe)
    got = [tuple(r) for r in bar_stream.stored_bars(spark, store).collect()]
    assert compare(got, [tuple(r) for r in expected.collect()]) == []
    assert spark.read.parquet(f"{store}/quarantine").count() == 1
