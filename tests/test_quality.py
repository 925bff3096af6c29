"""Data assertions: each fault trips only its own check."""

from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.operators import quality
from ridgeline.operators.universe import accepted_universe, rejected_constituents

CLEAN = [("Made-up One Ltd", "Banking", "ONE", "EQ", "IN0000000001"), ("Made-up Two Ltd", "Realty", "TWO", "EQ", "IN0000000002")]


def _df(spark, rows):
    return spark.createDataFrame(rows, schemas.CONSTITUENTS)


def test_universe_rules(spark):
    rows = CLEAN + [
        ("  Spaced Ltd ", "Realty", " SPC ", "EQ", ""),
        ("Dup Ltd", "Realty", "DUP", "EQ", "I1"),
        ("Dup Ltd (Old)", "Realty", "DUP", "EQ", "I1"),
        ("Copy Ltd", "Realty", "CPY", "EQ", "I2"),
        ("Copy Ltd", "Realty", "CPY", "EQ", "I2"),
        (None, "Realty", "NOCO", "EQ", "I3"),
        ("Long Ltd", "Realty", "L" * 21, "EQ", "I4"),
        ("N" * 201, "Realty", "LONGNAME", "EQ", "I5"),
        ("Ind Ltd", "I" * 101, "LONGIND", "EQ", "I6"),
        ("No Symbol", "Realty", "   ", "EQ", "I7"),
    ]
    acc = {r.symbol: r for r in accepted_universe(_df(spark, rows)).collect()}
    assert set(acc) == {"ONE", "TWO", "SPC", "CPY"}
    assert acc["SPC"].company == "Spaced Ltd" and acc["SPC"].isin is None
    rej = {(r.symbol, r.reason) for r in rejected_constituents(_df(spark, rows)).collect()}
    assert ("DUP", "unique_symbol") in rej and ("NOCO", "not_null_company") in rej
    assert (None, "not_null_symbol") in rej and ("L" * 21, "length_symbol") in rej
    assert ("LONGNAME", "length_company") in rej and ("LONGIND", "length_industry") in rej


def test_each_fault_trips_one_check(spark):
    signals = spark.createDataFrame(
        [("ONE", "Co", None, None, None, 1, "buy"), ("TWO", "Co", None, None, None, 2, "hold"), ("THR", "Co", None, None, None, 3, None)],
        "symbol string, company string, ltp decimal(18,2), yearlyhigh decimal(18,2), updatedat date, diff_rank bigint, buyorsell string",
    )
    bad_side = quality.check_accepted(signals, "buyorsell")
    assert [r.symbol for r in bad_side.collect()] == ["TWO"]
    nulls = quality.check_not_null(signals, ["buyorsell"])
    assert [r.symbol for r in nulls.collect()] == ["THR"]
    dup = quality.check_unique(_df(spark, CLEAN + [CLEAN[0]]), ["symbol"])
    assert [(r.symbol, r.n_rows) for r in dup.collect()] == [("ONE", 2)]
    lengths = quality.check_lengths(_df(spark, CLEAN + [("x", "y", "S" * 21, "EQ", "I")]), {"symbol": 20, "company": 200})
    assert [(r.symbol, r.column_name) for r in lengths.collect()] == [("S" * 21, "symbol")]
    assert quality.check_not_null(_df(spark, CLEAN), ["symbol", "company"]).count() == 0
    assert signals.filter(F.col("buyorsell") == "buy").count() == 1


def test_conflict_flag_edge_cases(spark):
    from datetime import date
    from decimal import Decimal as D

    from ridgeline.operators import bars as bar_ops

    universe = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "symbol string")
    d1 = date(2024, 1, 2)
    one = D("10.00")
    rows = [
        ("AAA", d1, one, one, one, None, 5),  # the same row twice, NULL close included: no conflict
        ("AAA", d1, one, one, one, None, 5),
        ("BBB", d1, one, one, one, None, 5),  # NULL against a value: conflict, the value wins
        ("BBB", d1, one, one, one, one, 5),
        ("CCC", d1, one, one, one, one, 5),  # two tickers for one symbol, same values: conflict
        ("CCC.NS", d1, one, one, one, one, 5),
        ("DDD.NS", d1, one, one, one, one, 7),  # a single delivery
        ("ZZZ", d1, one, one, one, one, 1),  # not a constituent: not output
    ]
    raw = spark.createDataFrame(rows, schemas.DAILY_BARS)
    got = {r.symbol: (r.conflicting, r.close) for r in bar_ops.clean_bars_flagged(raw, universe).collect()}
    assert got == {"AAA": (False, None), "BBB": (True, one), "CCC": (True, one), "DDD": (False, one)}
