"""Jobs whose input qualifies nothing, and symbols seen only after the last Saturday."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ridgeline.operators import feed as feed_ops
from ridgeline.operators import quotes as quote_ops
from ridgeline import schemas
from ridgeline.plans import loading, momentum, weekly
from ridgeline.streaming.feed import ALERT_FIELDS, current_alerts, current_latest_quotes, ingested_rejects
from tests.test_pages import page

BAR_FIELDS = "symbol string, trade_date date, open decimal(18,2), high decimal(18,2), low decimal(18,2), close decimal(18,2), volume bigint"


def test_symbol_first_traded_after_the_last_saturday(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [("OLD", day(4), 1, 2, 1, 2, 5), ("OLD", day(9), 1, 2, 1, 2, 5), ("NEW", day(9), 1, 2, 1, 2, 5)]
    bars = spark.createDataFrame([(s, d, *map(Decimal, p), v) for s, d, *p, v in rows], BAR_FIELDS)
    assert [(r.symbol, r.as_of) for r in quote_ops.quotes_from_bars(bars).collect()] == [("OLD", day(6))]


def test_feed_without_a_saturday(spark):
    noon = dt.datetime(2024, 1, 9, 12)
    records = spark.createDataFrame([("A", "A", noon)], "symbol string, company string, timestamp timestamp")
    records = records.withColumns({"ltp": F.lit(1).cast("decimal(18,2)"), "yearlyhigh": F.lit(2).cast("decimal(18,2)")})
    assert feed_ops.feed_saturdays(records).count() == 0


def test_first_rebalance_date_has_no_trades(spark, data_root):
    assert momentum.monthly_run_for_date(spark, f"{data_root}/sf0.001", as_of="2018-02-01").count() == 0


def test_alerts_lapse_with_the_latest_version(spark, scratch):
    latest = "SELECT 'A' AS symbol, timestamp'2024-01-09 12:00:00' AS timestamp, 'A' AS company, 1.00BD AS ltp, 2.00BD AS yearlyhigh, {0} AS batch_id, {0} AS version"
    for batch in (0, 1):
        spark.sql(latest.format(batch)).write.partitionBy("version").mode("append").parquet(f"{scratch}/latest")
        if batch == 0:
            alert = spark.createDataFrame([("A", dt.datetime(2024, 1, 9), None, None, 1.0)], ALERT_FIELDS).withColumns({"batch_id": F.lit(0).cast("bigint"), "version": F.lit(0)})
            alert.write.partitionBy("version").parquet(f"{scratch}/alerts")
            assert current_alerts(spark, scratch).count() == 1
    assert current_alerts(spark, scratch).count() == 0
    assert current_latest_quotes(spark, scratch).count() == 1


def test_a_feed_without_rejects_reads_as_empty(spark, scratch):
    assert ingested_rejects(spark, f"{scratch}/nothing").count() == 0


def _write_pages(spark, root, pages):
    rows = [(i, "AAA", at, html) for i, (at, html) in enumerate(pages)]
    spark.createDataFrame(rows, schemas.QUOTE_PAGES).write.mode("overwrite").parquet(f"{root}/quote_pages.parquet")


def _write_constituents(spark, root):
    row = ["AAA" if c == "symbol" else "EQ" if c == "series" else f"Made-up {c}"[:12] for c in schemas.CONSTITUENTS.fieldNames()]
    spark.createDataFrame([tuple(row)], schemas.CONSTITUENTS).write.parquet(f"{root}/constituents.parquet")


def test_a_date_without_candidates_loses_its_earlier_rows(spark, scratch):
    near, unreadable = page("990.00", "500.00 - 1,000.00"), page("N/A", "N/A")
    first, second = dt.datetime(2024, 7, 6, 4), dt.datetime(2024, 7, 13, 4)
    _write_constituents(spark, scratch)
    _write_pages(spark, scratch, [(first, near), (second, near)])
    store = f"{scratch}/store"
    assert weekly.append_rankings(spark, scratch, store).count() == 2
    _write_pages(spark, scratch, [(first, near), (second, unreadable)])
    assert [r.updatedat for r in weekly.append_rankings(spark, scratch, store).collect()] == [first.date()]


def test_weekly_run_starts_on_a_date_without_signals(spark, scratch):
    near, unreadable = page("990.00", "500.00 - 1,000.00"), page("N/A", "N/A")
    _write_constituents(spark, scratch)
    _write_pages(spark, scratch, [(dt.datetime(2024, 7, 6, 4), unreadable), (dt.datetime(2024, 7, 13, 4), near)])
    store = f"{scratch}/store"
    assert weekly.weekly_run_for_date(spark, scratch, "2024-07-06", store).count() == 0
    assert [(r.symbol, r.buyorsell) for r in weekly.weekly_run_for_date(spark, scratch, "2024-07-13", store).collect()] == [("AAA", "buy")]


def test_constituents_load_from_csv(spark, scratch):
    header = ",".join(schemas.CONSTITUENTS.fieldNames())
    values = {"symbol": "M&M", "series": "EQ", "company": '"Müller, Söhne & Co"'}
    with open(f"{scratch}/list.csv", "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(values.get(c, "Autos") for c in schemas.CONSTITUENTS.fieldNames()) + "\n")
    loaded = loading.load_constituents(spark, scratch, store=f"{scratch}/store", csv=f"{scratch}/list.csv").collect()
    assert [(r.symbol, r.company) for r in loaded] == [("M&M", "Müller, Söhne & Co")]
