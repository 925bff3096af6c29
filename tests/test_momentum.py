"""Momentum, volatility and monthly portfolio rules on small hand-built bars."""

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.functions.columns import naive_momentum, ratio
from ridgeline.operators import bars as bar_ops
from ridgeline.operators import portfolio as pf

DAYS = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
CLOSES = {
    "AAA": ["100", "110", "99", "108.90"],
    "BBB": ["50", "51", "52", "53"],
    "CCC": ["20", "20", "20", "20"],
    "DDD": ["30", "33"],
}


def _bars(spark):
    rows = []
    for sym, closes in CLOSES.items():
        for day, c in zip(DAYS[-len(closes):], closes):
            rows.append((sym, day, D(c), D(c), D(c), D(c), 1))
    return spark.createDataFrame(rows, schemas.CLEAN_BARS)


def test_volatility_and_trailing_return(spark):
    bars = _bars(spark)
    dates = spark.createDataFrame([(DAYS[-1],)], "as_of date")
    vol = {r.symbol: r for r in pf.volatility_on_bar_dates(bars, dates).collect()}
    assert round(vol["AAA"].volatility, 6) == 1.839177 and vol["AAA"].n_returns == 3
    assert round(vol["BBB"].volatility, 6) == 0.005988
    assert vol["CCC"].volatility == 0.0
    assert vol["DDD"].volatility is None and vol["DDD"].n_returns == 1
    ret = {r.symbol: r.ret_3 for r in bar_ops.trailing_return(bars, 3).filter(F.col("trade_date") == DAYS[-1]).collect()}
    assert round(ret["AAA"], 6) == 0.089 and round(ret["BBB"], 6) == 0.06 and ret["CCC"] == 0.0 and ret["DDD"] is None


def test_naive_momentum_and_ratio(spark):
    rows = [("AAA", D("110"), D("95")), ("BBB", D("54"), D("48")), ("CCC", D("20"), D("20")), ("ZER", D("5"), D("0")), ("NUL", None, D("1"))]
    df = spark.createDataFrame(rows, "symbol string, day_high decimal(18,2), yearlylow decimal(18,2)")
    got = {r.symbol: r.m for r in df.select("symbol", naive_momentum().alias("m")).collect()}
    assert round(got["AAA"], 6) == 0.157895 and got["BBB"] == 0.125 and got["CCC"] == 0.0
    assert got["ZER"] is None and got["NUL"] is None
    assert spark.range(1).select(ratio(F.lit(1.0), F.lit(0.0)).alias("r")).first().r is None


def test_window_excludes_first_bar_return(spark):
    # Two bars a year apart plus one close pair inside the window: only the inside pair counts.
    rows = [
        ("X", dt.date(2023, 1, 2), D("10")),
        ("X", dt.date(2023, 12, 1), D("20")),
        ("X", dt.date(2024, 1, 2), D("40")),
        ("X", dt.date(2024, 1, 3), D("20")),
    ]
    bars = spark.createDataFrame([(s, d, c, c, c, c, 1) for s, d, c in rows], schemas.CLEAN_BARS)
    dates = spark.createDataFrame([(dt.date(2024, 1, 3),)], "as_of date")
    r = pf.window_volatility(bars, dates).first()
    assert r.n_returns == 2
    expected = math.sqrt(((math.log(2) - 0) ** 2 + (math.log(0.5) - 0) ** 2) / 1) * math.sqrt(252)
    assert math.isclose(r.volatility, expected, rel_tol=1e-12)


def test_rebalance_dates_weights_and_trades(spark):
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 3, 4)]
    bars = spark.createDataFrame([("A", d, D("1"), D("1"), D("1"), D("1"), 1) for d in days], schemas.CLEAN_BARS)
    dates = pf.rebalance_dates(bars)
    assert sorted(r.as_of for r in dates.collect()) == [days[0], days[2], days[4]]
    picks = [(days[0], "A", 1.0), (days[0], "B", 1.0), (days[2], "B", 1.0), (days[2], "C", 1.0), (days[4], "C", 1.0)]
    from ridgeline.operators.screens import equal_weights

    weights = equal_weights(spark.createDataFrame(picks, "as_of date, symbol string, score double"))
    trades = {(r.as_of, r.symbol): r.change for r in pf.rebalance_trades(weights, dates).collect()}
    assert trades == {
        (days[0], "A"): 0.5, (days[0], "B"): 0.5,
        (days[2], "A"): -0.5, (days[2], "B"): 0.0, (days[2], "C"): 0.5,
        (days[4], "B"): -0.5, (days[4], "C"): 0.5,
    }
    turn = {r.as_of: (r.turnover, r.names_in, r.names_out, r.names_held) for r in pf.turnover(pf.rebalance_trades(weights, dates), dates).collect()}
    assert turn[days[2]] == (0.5, 1, 1, 2) and turn[days[4]] == (0.5, 0, 1, 1)


def test_last_before_crosses_blocks(spark):
    d = dt.date
    # Values of one symbol with a gap of more than a year between them, so
    # some probes must take a value from an earlier 365-day block.
    values = [("A", d(2020, 1, 1)), ("A", d(2023, 6, 1)), ("A", d(2023, 6, 3)), ("B", d(2022, 2, 2))]
    probes = [
        ("A", d(2019, 12, 31), 1),  # nothing before
        ("A", d(2020, 1, 1), 2),  # same-day value does not count
        ("A", d(2022, 12, 30), 3),  # two blocks after the last value
        ("A", d(2023, 6, 1), 4),
        ("A", d(2023, 6, 2), 5),
        ("A", d(2023, 6, 4), 6),
        ("A", d(2023, 6, 4), 7),  # repeated probe date
        ("B", d(2030, 1, 1), 8),
        ("C", d(2023, 1, 1), 9),  # symbol without values
        (None, d(2023, 1, 1), 10),
    ]
    vdf = spark.createDataFrame(values, "symbol string, d date").withColumn("v", F.struct(F.col("d").alias("at"), F.lit(1).alias("x")))
    pdf = spark.createDataFrame(probes, "symbol string, d date, id int")
    got = {r.id: (r.prior.at if r.prior else None) for r in bar_ops.last_before(vdf, pdf, "v").collect()}
    expected = {}
    for sym, day, pid in probes:
        before = [vd for vs, vd in values if vs == sym and sym is not None and vd < day]
        expected[pid] = max(before) if before else None
    assert got == expected
