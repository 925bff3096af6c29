"""What to do about pages and records that are missing or late."""

import datetime as dt
from decimal import Decimal as D

from ridgeline import schemas
from ridgeline.operators import feed, quotes

RECORDS = "symbol string, timestamp timestamp, received_at timestamp, company string, ltp decimal(18,2), yearlyhigh decimal(18,2)"


def at(month, day, year=2024):
    return dt.datetime(year, month, day, 12, tzinfo=dt.timezone.utc)


def universe_of(spark, *symbols):
    return spark.createDataFrame([(s, None, s) for s in symbols], "company string, industry string, symbol string")


def records_of(spark, *rows):
    priced = lambda p: None if p is None else D(p)
    return spark.createDataFrame([(s, sent, got, s, priced(ltp), priced(high)) for s, sent, got, ltp, high in rows], RECORDS)


def test_fetch_plan(spark):
    pages = [(1, "AAA", at(1, 6), D(1), D(2), False), (2, "AAA", at(1, 13), None, None, True), (3, "BBB", at(1, 6), None, None, True), (4, "ZZZ", at(1, 20), D(1), D(2), False)]
    plan = quotes.fetch_plan(universe_of(spark, "AAA", "BBB", "CCC"), spark.createDataFrame(pages, schemas.PAGE_QUOTES), "q/")
    assert {(r.symbol, r.url, r.last_read_at is None, r.n_missed) for r in plan.collect()} == {
        ("AAA", "q/AAA.NS", False, 2),
        ("BBB", "q/BBB.NS", True, 3),
        ("CCC", "q/CCC.NS", True, 3),
    }


def test_quotes_from_the_first_source_that_has_one(spark):
    saturday = dt.date(2024, 1, 6)
    pages = spark.createDataFrame([(1, "AAA", at(1, 6), D(1), D(2), False), (2, "BBB", at(1, 6), None, None, True)], schemas.PAGE_QUOTES)
    records = records_of(
        spark,
        ("AAA", at(1, 5), at(1, 5), 8, 9),
        ("BBB", at(1, 3), at(1, 3), 5, 9),
        ("BBB", at(1, 5), at(1, 5), 6, None),
        ("CCC", at(12, 30, 2023), at(1, 5), 6, 7),
    )
    bars = [
        ("CCC", dt.date(2022, 12, 1), 99, 99), ("CCC", dt.date(2023, 2, 1), 9, 8), ("CCC", dt.date(2024, 1, 4), 7, 7),
        ("CCC", dt.date(2024, 1, 5), None, None), ("DDD", dt.date(2023, 12, 30), 5, 5),
    ]
    price = lambda p: None if p is None else D(p)
    clean = spark.createDataFrame([(s, d, None, price(high), price(high), price(close), 1) for s, d, high, close in bars], schemas.CLEAN_BARS)
    found = quotes.filled_weekly(universe_of(spark, "AAA", "BBB", "CCC", "DDD"), pages, records, clean, [saturday]).collect()
    assert {(r.symbol, r.ltp, r.yearlyhigh, r.updatedat, r.source) for r in found} == {
        ("AAA", D(1), D(2), saturday, "page"),
        ("BBB", D(5), D(9), saturday, "feed"),
        ("CCC", D(7), D(9), saturday, "bars"),
        ("DDD", None, None, saturday, None),
    }


def test_bars_before_the_first_window_are_not_sorted(spark):
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 13)]
    bars = [("AAA", dt.date(2015, 1, 1) + dt.timedelta(days=i), None, D(i), D(i), D(i), 1) for i in range(3300)]
    pages = spark.createDataFrame([], schemas.PAGE_QUOTES)
    found = quotes.filled_weekly(universe_of(spark, "AAA"), pages, records_of(spark), spark.createDataFrame(bars, schemas.CLEAN_BARS), days)
    assert {(r.updatedat, r.ltp, r.yearlyhigh, r.source) for r in found.collect()} == {(d, D((d - bars[0][1]).days), D((d - bars[0][1]).days), "bars") for d in days}
    assert ">= 2023-01-07" in found._jdf.queryExecution().optimizedPlan().toString()


def test_late_records_change_picks(spark):
    records = records_of(
        spark,
        ("AAA", at(1, 4), at(1, 4), 100, 103),
        ("AAA", at(1, 5), at(1, 8), 102, 103),
        ("AAA", at(1, 5), at(1, 9), 102, 103),
        ("AAA", at(1, 12), at(1, 14), 50, 103),
        ("ZZZ", at(1, 4), at(3, 1), 100, 101),
    )
    found = feed.late_record_impact(records, universe_of(spark, "AAA", "BBB"))
    assert {tuple(r) for r in found.collect()} == {
        (dt.date(2024, 1, 6), "AAA", D(100), D(102), 1, 1),
        (dt.date(2024, 1, 13), "AAA", D(102), D(50), 1, None),
    }
    assert feed.late_record_impact(records.limit(0), universe_of(spark, "AAA")).count() == 0
