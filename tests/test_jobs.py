"""Job-level checks on real tables: publish round trip, as-of reconciliation, coverage and percentiles."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridgeline.plans import feed, loading, momentum
from ridgeline.plans.common import Inputs
from tests.oracle import compare


def test_publish_round_trip(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    published = feed.publish_quote_records(spark, root, store=scratch)
    for _ in range(2):
        loaded = feed.ingest_feed_files(spark, f"{scratch}/records", f"{scratch}/loaded")
        assert loaded.count() == published.count() > 0
    assert feed.quarantined_lines(spark, f"{scratch}/loaded").count() == 0
    back = loaded.select("company", "timestamp", "symbol", "ltp", "yearlyhigh")
    assert compare([tuple(r) for r in back.collect()],
                   [tuple(r) for r in published.select("company", "timestamp", "symbol", "ltp", "yearlyhigh").collect()]) == []


def test_page_reconciliation_as_of(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {r.page_id: r for r in momentum.reconcile_page_quotes(spark, root).collect()}
    inp = Inputs(spark, root)
    bars = {}
    for r in inp.bars.select("symbol", "trade_date", "close", "high").collect():
        bars.setdefault(r.symbol, []).append(r)
    checked = 0
    for p in inp.page_quotes.filter(~F.col("error")).collect():
        day = p.fetched_at.date() if p.fetched_at.tzinfo is None else p.fetched_at.astimezone(dt.timezone.utc).date()
        before = [b for b in bars.get(p.symbol, []) if b.trade_date < day]
        if not before:
            assert p.page_id not in got
            continue
        last = max(before, key=lambda b: b.trade_date)
        highs = [b.high for b in bars[p.symbol] if last.trade_date - dt.timedelta(days=365) < b.trade_date <= last.trade_date and b.high is not None]
        r = got[p.page_id]
        assert (r.bar_date, r.bar_close) == (last.trade_date, last.close)
        assert r.bar_yearlyhigh == (max(highs) if highs else None)
        assert r.ltp_diff == (None if last.close is None else p.ltp - last.close)
        checked += 1
    assert checked > 0


def test_page_fetch_coverage_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    cov = loading.page_fetch_coverage(spark, root).collect()
    n_universe = Inputs(spark, root).universe.count()
    assert cov and all(r.n_universe == n_universe and r.n_fetched + r.n_missing == n_universe for r in cov)
    assert all(r.n_readable <= r.n_fetched and r.n_refetched <= r.n_fetched for r in cov)


def test_volatility_percentiles_within_rank_bound(spark, data_root):
    import math

    root = os.path.join(data_root, "sf0.001")
    vols = {}
    for r in momentum.annualized_volatility_history(spark, root).filter(F.col("volatility").isNotNull()).collect():
        vols.setdefault(r.as_of, []).append(r.volatility)
    for r in momentum.volatility_percentiles_approx(spark, root).collect():
        values = sorted(vols[r.as_of])
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_clean_bars_conflict_report(spark, data_root, scratch):
    import pyarrow.parquet as pq

    root = os.path.join(data_root, "odd")
    kept = {(r.symbol, r.trade_date) for r in loading.clean_daily_bars(spark, root, store=scratch).select("symbol", "trade_date").collect()}
    reported = {(r.symbol, r.trade_date) for r in spark.read.parquet(f"{scratch}/conflicts").collect()}
    accepted = {r.symbol for r in Inputs(spark, root).universe.select("symbol").collect()}
    versions = {}
    for row in pq.read_table(os.path.join(root, "daily_bars.parquet")).to_pylist():
        ticker = row["ticker"]
        symbol = ticker[:-3] if ticker is not None and ticker.endswith(".NS") else ticker
        if symbol in accepted:
            full = tuple(row[c] for c in ("ticker", "open", "high", "low", "close", "volume"))
            versions.setdefault((symbol, row["trade_date"]), set()).add(full)
    assert kept == set(versions)
    assert reported == {k for k, v in versions.items() if len(v) > 1}
    assert reported


def test_filled_quotes_keep_all_page_quotes(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        filled = loading.weekly_quotes_filled(spark, root, store=scratch).collect()
    keys = {(r.symbol, r.updatedat) for r in filled}
    assert len(keys) == len(filled) == Inputs(spark, root).universe.count() * len({r.updatedat for r in filled})
    load = loading.weekly_quote_load(spark, root).filter("ltp IS NOT NULL").collect()
    own = {(r.symbol, r.updatedat): (r.ltp, r.yearlyhigh, r.source) for r in filled}
    assert load and all(own[r.symbol, r.updatedat] == (r.ltp, r.yearlyhigh, "page") for r in load)


def test_universe_coverage(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    inp = Inputs(spark, root)
    days, others = {}, {name: {} for name in ("quotes", "pages", "errors", "records")}
    for r in inp.bars.collect():
        days.setdefault(r.symbol, []).append(r.trade_date)
    rows = {"quotes": set(inp.raw("exchange_quotes").collect()), "pages": inp.page_quotes.collect(), "records": inp.records.select("symbol").collect()}
    rows["errors"] = [r for r in rows["pages"] if r.error]
    for name, found in rows.items():
        for r in found:
            others[name][r.symbol] = others[name].get(r.symbol, 0) + 1
    expected = set()
    for (symbol,) in inp.universe.select("symbol").collect():
        own = days.get(symbol, [])
        expected.add((symbol, len(own), min(own, default=None), max(own, default=None), *(others[n].get(symbol, 0) for n in ("quotes", "pages", "errors", "records"))))
    assert {tuple(r) for r in loading.universe_coverage(spark, root).collect()} == expected
