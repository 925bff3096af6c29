"""The fixed-size list: keep near-high top holdings, sell the rest, top up by smallest gap."""

import datetime as dt
from decimal import Decimal as D

from ridgeline.operators import portfolio as pf
from ridgeline.plans import weekly

DAY = dt.date(2024, 7, 13)


def test_keep_sell_and_top_up(spark):
    quotes = spark.createDataFrame(
        [
            ("Co A", "A", D("100"), D("101")),
            ("Co B", "B", D("25"), D("27")),
            ("Co D", "D", D("300"), D("303")),
            ("Co C", "C", D("400"), D("404")),
            ("Co E", "E", D("500"), D("505")),
            ("Co U", "U", None, None),
        ],
        "company string, symbol string, ltp decimal(18,2), yearlyhigh decimal(18,2)",
    )
    held = spark.createDataFrame([("A",), ("B",), ("C",), ("U",)], "symbol string")
    got = {(r.symbol, r.buyorsell, None if r.ltp is None else str(r.ltp)) for r in pf.fixed_size_step(quotes, held, DAY, size=3).collect()}
    assert got == {("A", "buy", "100.00"), ("D", "buy", "300.00"), ("E", "buy", "500.00"),
                   ("B", "sell", "25.00"), ("C", "sell", "400.00"), ("U", "sell", None)}


def test_first_date_buys_smallest_gaps(spark):
    quotes = spark.createDataFrame(
        [("x", s, D(p), D(h)) for s, p, h in [("A", "100", "100"), ("B", "50", "52"), ("C", "30", "31"), ("D", "19", "19.5")]],
        "company string, symbol string, ltp decimal(18,2), yearlyhigh decimal(18,2)",
    )
    held = spark.createDataFrame([], "symbol string")
    got = sorted(r.symbol for r in pf.fixed_size_step(quotes, held, DAY, size=2).collect())
    assert got == ["A", "C"]


def test_events_match_the_stored_list(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    rows = weekly.fixed_size_rebalance(spark, tables, store=scratch).collect()
    events = weekly.fixed_size_events(spark, tables, store=scratch).collect()
    assert {(r.symbol, r.run_date) for r in events if r.event == "exit"} == {(r.symbol, r.updatedat) for r in rows if r.buyorsell == "sell"}
    held = {}
    for r in sorted(events, key=lambda r: r.run_date):
        assert (r.event == "entry") != held.get(r.symbol, False)
        held[r.symbol] = r.event == "entry"
    newest = max(r.updatedat for r in rows)
    assert {s for s, on in held.items() if on} == {r.symbol for r in rows if r.updatedat == newest and r.buyorsell == "buy"}
