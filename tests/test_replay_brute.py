"""One-job replays of the weekly list against a literal week-by-week loop over real tables."""

import os

from pyspark.sql import functions as F

from ridgeline.operators import quotes as quote_ops
from ridgeline.plans import weekly
from ridgeline.plans.common import Inputs
from tests import brute

COLS = ["symbol", "company", "ltp", "yearlyhigh", "updatedat", "diff_rank", "buyorsell"]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _brows(dicts, cols):
    return sorted(tuple(d[c] for c in cols) for d in dicts)


def test_page_replays(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ranks = [r.asDict() for r in weekly.append_rankings(spark, root).collect()]
    runs = sorted(r.updatedat for r in quote_ops.scrape_dates(Inputs(spark, root).raw("quote_pages")).collect())
    final, changes, listed, versions = brute.replay(ranks, runs)
    assert _rows(weekly.weekly_signal_run(spark, root), COLS) == _brows(final, COLS)
    assert _rows(weekly.weekly_changes(spark, root), ["run_date"] + COLS) == _brows(changes, ["run_date"] + COLS)
    assert sorted(tuple(r) for r in weekly.signal_events(spark, root).collect()) == sorted(brute.events(listed))
    hist = COLS + ["valid_from", "valid_to"]
    assert _rows(weekly.signal_snapshot(spark, root), hist) == _brows(versions, hist)


def test_bar_events(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ranks = [r.asDict() for r in weekly.rankings_from_bars(spark, root).collect()]
    runs = sorted({r["updatedat"] for r in ranks})
    _, _, listed, _ = brute.replay(ranks, runs)
    assert sorted(tuple(r) for r in weekly.signal_events_from_bars(spark, root).collect()) == sorted(brute.events(listed))


def test_fixed_size_against_loop(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    inp = Inputs(spark, root)
    runs = sorted(r.updatedat for r in quote_ops.scrape_dates(inp.raw("quote_pages")).collect())
    universe = {r.symbol: r.company for r in inp.universe.collect()}
    quoted = quote_ops.quoted_weekly(inp.universe, inp.page_quotes).collect()
    by_date = {d: {s: (c, None, None) for s, c in universe.items()} for d in runs}
    for r in quoted:
        if r.updatedat in by_date:
            by_date[r.updatedat][r.symbol] = (r.company, r.ltp, r.yearlyhigh)
    expected = sorted(brute.fixed_size(by_date), key=str)
    got = sorted((tuple(r) for r in weekly.fixed_size_rebalance(spark, root).collect()), key=str)
    assert got == expected


def test_incremental_runs_equal_replay(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    runs = sorted(r.updatedat for r in quote_ops.scrape_dates(Inputs(spark, root).raw("quote_pages")).collect())
    store = f"{scratch}/state"
    weekly.weekly_run_for_date(spark, root, run_date=runs[len(runs) // 2], store=store)
    resumed = _rows(weekly.weekly_run_for_date(spark, root, run_date=runs[-1], store=store), COLS)
    again = _rows(weekly.weekly_run_for_date(spark, root, run_date=runs[-1], store=store), COLS)
    assert resumed == again == _rows(weekly.weekly_signal_run(spark, root), COLS)
    assert spark.read.parquet(f"{store}/_runs").filter(F.col("run_key") == runs[-1]).count() == 1
