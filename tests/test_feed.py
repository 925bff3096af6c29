"""Feed lines: the closed record schema, reject reasons, latest-quote ties, lateness and round trips."""

import datetime as dt
import json
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.operators import feed as feed_ops
from ridgeline.plans import feed
from ridgeline.sources import feed as feed_src

T0 = dt.datetime(2024, 7, 1, 4, 0)


def rec(**fields):
    return json.dumps({"type": "RECORD", "stream": "momentum_stream", "record": fields})


# Made-up feed lines for the test, including deliberately broken ones.
LINES = [
    ('{"type": "SCHEMA", "stream": "momentum_stream", "schema": {}}', None),
    (rec(company="A Co", timestamp="2024-07-01T10:00:00Z", symbol="A", ltp=100.0, yearlyhigh=110.5), "record"),
    (rec(company="B Co", timestamp="2024-07-01T15:30:00+05:30", symbol="B", ltp=50, yearlyhigh=None), "record"),
    (rec(symbol="C"), "record"),
    ('{"type": "RECORD", "stream": "momentum_stream", "record": {"symbol": "D", "ltp": 1', "unparseable"),
    ("", "unparseable"),
    ("[1, 2]", "unparseable"),
    ('{"type": "HELLO"}', "unknown_message"),
    (json.dumps({"type": "RECORD", "stream": "other", "record": {}}), "unknown_message"),
    (json.dumps({"type": "RECORD", "stream": "momentum_stream", "record": 5}), "unknown_message"),
    (rec(symbol="E", ltp=1.0, venue="x"), "extra_field"),
    (rec(symbol="F", ltp="1,234.50"), "wrong_type"),
    (rec(symbol="G", timestamp="2024-07-01"), "wrong_type"),
    (rec(symbol=7), "wrong_type"),
    ('{"type": "STATE", "value": {"bookmarks": {"momentum_stream": {"timestamp": "2024-07-01T11:00:00Z"}}}}', None),
]


def _feed(spark):
    rows = [("f1.jsonl", i + 1, T0 + dt.timedelta(seconds=i), line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, schemas.QUOTE_FEED)


def test_classification(spark):
    judged = {r.line_no: r for r in feed_src.classify_lines(_feed(spark)).collect()}
    for i, (_, expected) in enumerate(LINES):
        r = judged[i + 1]
        if expected is None:
            assert r.kind == "skip"
        elif expected == "record":
            assert r.kind == "record" and r.reason is None
        else:
            assert (r.kind, r.reason) == ("reject", expected), (i + 1, r.reason)
    b = judged[3]
    assert b.timestamp == dt.datetime(2024, 7, 1, 10, 0) and str(b.ltp) == "50.00" and b.yearlyhigh is None


def test_file_audit(spark):
    audit = feed_ops.file_audit(feed_src.classify_lines(_feed(spark))).first()
    assert (audit.n_lines, audit.n_records, audit.n_rejects) == (15, 3, 10)
    assert audit.max_timestamp == dt.datetime(2024, 7, 1, 10, 0)
    assert audit.bookmark == dt.datetime(2024, 7, 1, 11, 0) and audit.behind is False


def _records(spark, rows):
    cols = ["file_name", "line_no", "received_at", "timestamp", "company", "symbol", "ltp", "yearlyhigh"]
    return spark.createDataFrame(rows, schemas.FEED_RECORDS).select(*cols)


def test_latest_quote_ties(spark):
    from decimal import Decimal as D

    t = dt.datetime(2024, 7, 1, 10)
    rows = [
        ("f1", 1, t, t, "Old", "A", D("100.00"), D("110.00")),
        ("f2", 1, t, t, "New", "A", D("100.00"), D("110.00")),
        ("f2", 2, t, t, None, "A", D("99.00"), D("120.00")),
        ("f3", 1, t, t - dt.timedelta(hours=1), "Z", "A", D("500.00"), None),
        ("f1", 2, t, t, "B", "B", None, D("1.00")),
        ("f1", 3, t, t, "B", "B", D("1.00"), None),
    ]
    got = {r.symbol: r for r in feed_ops.latest_quotes(_records(spark, rows)).collect()}
    assert (got["A"].company, str(got["A"].ltp)) == ("Old", "100.00")
    assert str(got["B"].ltp) == "1.00"


def test_late_records_match_brute_force(spark):
    from decimal import Decimal as D

    rows = []
    base = dt.datetime(2024, 7, 1, 9)
    offsets = [0, 5, 3, 9, 1, 12, 12, 2, 20, 7]
    for i, off in enumerate(offsets):
        received = base + dt.timedelta(minutes=37 * i)
        rows.append((f"f{i // 3}", i, received, base + dt.timedelta(minutes=off * 10), "Co", "S" if i % 4 else "T", D("1.00"), None))
    got = {(r.file_name, r.line_no): r.lateness_seconds for r in feed_ops.late_records(_records(spark, rows)).collect()}
    expected = {}
    for j, r in enumerate(rows):
        earlier = [x[3] for x in rows[:j] if x[5] == r[5]]
        if earlier and max(earlier) > r[3]:
            expected[(r[0], r[1])] = (max(earlier) - r[3]).total_seconds()
    assert got == expected


def test_late_records_broadcast_no_buckets(spark):
    rows = [("f1", 1, T0, T0, "A Co", "A", D("1.00"), D("2.00")), ("f1", 2, T0, T0 - dt.timedelta(minutes=3), "A Co", "A", D("1.00"), D("2.00"))]
    late = feed_ops.late_records(spark.createDataFrame(rows, schemas.FEED_RECORDS))
    assert [r.lateness_seconds for r in late.collect()] == [180.0]
    assert "BroadcastExchange" not in late._jdf.queryExecution().executedPlan().toString()


def test_record_lines_round_trip(spark):
    from decimal import Decimal as D

    rows = [(D("1234.50"), "Made-up & Co's", dt.datetime(2024, 7, 6, 3, 50, 10, 123456), "M&M", D("1300.05"))]
    recs = spark.createDataFrame(rows, "ltp decimal(18,2), company string, timestamp timestamp, symbol string, yearlyhigh decimal(18,2)")
    lines = feed_src.record_lines(recs).select(F.lit("f").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
                                               F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
    back = feed_src.feed_records(feed_src.classify_lines(lines)).first()
    assert (back.company, back.symbol, str(back.ltp), str(back.yearlyhigh), back.timestamp) == (
        "Made-up & Co's", "M&M", "1234.50", "1300.05", dt.datetime(2024, 7, 6, 3, 50, 10, 123456)
    )


def test_files_are_loaded_once(spark, scratch):
    line = '{"type": "RECORD", "stream": "momentum_stream", "record": {"symbol": "A"}}'
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/1", "w") as f:
        f.write(f"{line}\r\n\n{line}\n")
    store = f"{scratch}/store"
    assert sorted((r.file_name, r.line_no, r.symbol) for r in feed.ingest_feed_files(spark, f"{scratch}/in", store).collect()) == [("1", 1, "A"), ("1", 3, "A")]
    open(f"{scratch}/in/2", "w").close()
    with open(f"{scratch}/in/3", "w") as f:
        f.write(line)
    for _ in range(2):
        assert feed.ingest_feed_files(spark, f"{scratch}/in", store).count() == 3
        assert [(r.file_name, r.line_no, r.reason) for r in feed.quarantined_lines(spark, store).collect()] == [("1", 2, "unparseable")]
