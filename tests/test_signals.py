"""Weekly signal logic: the five-run worked case, step operators against the one-job replay."""

import datetime as dt

from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.functions import columns
from ridgeline.operators import signals as sig

WEEKS = [dt.date(2024, 1, 6) + dt.timedelta(days=7 * i) for i in range(5)]
HIGHS = {"X": "101.00", "Y": "202.00", "Z": "303.00"}
PRICES = {
    1: {"X": "100.00", "Y": "200.00", "Z": "300.00"},
    2: {"X": "90.00", "Y": "201.00", "Z": "301.00"},
    3: {"X": "100.00", "Y": "150.00", "Z": "250.00"},
    4: {"X": "100.00", "Y": "200.00", "Z": "250.00"},
    5: {"X": "100.00", "Y": "150.00", "Z": "250.00"},
}


def _rankings(spark):
    from decimal import Decimal

    from ridgeline.operators.screens import rankings

    rows = []
    for week, prices in PRICES.items():
        for sym, p in prices.items():
            rows.append((f"Co {sym}", "Ind", sym, Decimal(p), Decimal(HIGHS[sym]), WEEKS[week - 1]))
    quotes = spark.createDataFrame(rows, schemas.QUOTES)
    return rankings(quotes)


def _step_replay(spark, ranks, n):
    stored = None
    history = None
    changes_all = []
    for day in WEEKS:
        so_far = ranks.filter(F.col("updatedat") <= F.lit(day))
        current = sig.current_list(so_far, n=n)
        changes = sig.weekly_changes(current, stored)
        changes_all.append(changes.withColumn("run_date", F.lit(day)))
        stored = sig.upsert_signals(stored, changes).checkpoint()

        history = sig.snapshot_signals(history, stored).checkpoint()

    return stored, history, changes_all


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_worked_case_final_signals(spark):
    ranks = _rankings(spark)
    runs = sig.index_runs(ranks.select("updatedat"))
    listed = sig.listings(ranks, runs, n=2)
    final = sig.replay_signals(listed, runs)
    got = {(r.symbol, r.updatedat): r.buyorsell for r in final.collect()}
    w = WEEKS
    assert got == {("X", w[0]): "sell", ("X", w[2]): "buy", ("Y", w[0]): "sell", ("Z", w[1]): "sell"}


def test_worked_case_events(spark):
    ranks = _rankings(spark)
    runs = sig.index_runs(ranks.select("updatedat"))
    listed = sig.listings(ranks, runs, n=2)
    ev = {(r.symbol, r.run_date, r.event) for r in sig.signal_events(listed, runs).collect()}
    w = WEEKS
    assert ev == {
        ("X", w[0], "entry"), ("Y", w[0], "entry"), ("Z", w[1], "entry"), ("X", w[2], "entry"),
        ("X", w[1], "exit"), ("Z", w[2], "exit"), ("Y", w[4], "exit"),
    }


def test_replay_equals_steps(spark):
    ranks = _rankings(spark).cache()
    runs = sig.index_runs(ranks.select("updatedat"))
    listed = sig.listings(ranks, runs, n=2)
    stored, history, changes_all = _step_replay(spark, ranks, 2)
    cols = list(sig.SIGNAL_COLUMNS)
    assert _rows(sig.replay_signals(listed, runs), cols) == _rows(stored, cols)
    hcols = cols + ["valid_from", "valid_to"]
    assert _rows(sig.replay_snapshot(listed, runs), hcols) == _rows(history, hcols)
    step_changes = changes_all[0]
    for c in changes_all[1:]:
        step_changes = step_changes.unionByName(c)
    ccols = ["run_date"] + cols
    assert _rows(sig.replay_changes(listed, runs), ccols) == _rows(step_changes, ccols)


def test_ordered_rankings_and_the_latest_list(spark):
    ranks = _rankings(spark)
    found = [(r.updatedat, r.diff_rank, r.symbol) for r in sig.order_rankings(ranks).collect()]
    assert found == sorted(found, key=lambda r: (-r[0].toordinal(), r[1], r[2])) and found[0][0] == WEEKS[-1]
    # On the last date only X is near its high; earlier dates fill the list unless it is to be of one date.
    assert [(r.updatedat, r.symbol) for r in sig.current_list(ranks, n=2).collect()] == [(WEEKS[4], "X"), (WEEKS[3], "X")]
    assert [(r.updatedat, r.symbol) for r in sig.current_list(ranks, n=2, latest_only=True).collect()] == [(WEEKS[4], "X")]


def test_signal_texts(spark):
    rows = [(None, "AAA", "buy", WEEKS[0], "12.5"), ("Made-up Co", "B", "sell", WEEKS[1], "n/a")]
    frame = spark.createDataFrame(rows, "company string, symbol string, buyorsell string, updatedat date, ltp string")
    found = [tuple(r) for r in frame.select(columns.signal_label(), columns.signal_key(), columns.to_money("ltp").cast("string")).collect()]
    assert found == [(" - (AAA) - (buy)", "AAA2024-01-06", "12.50"), ("Made-up Co - (B) - (sell)", "B2024-01-13", None)]
