"""Weekly near-high jobs: screens, ranking history, the buy/sell replay, snapshots and checks.

The replay jobs compute every weekly run in one Spark job (see
:mod:`ridgeline.operators.signals`).  :func:`weekly_run_for_date` is the
incremental entry point that applies one Saturday at a time to stored state,
and :func:`fixed_size_rebalance` is inherently sequential, so it writes each
date before computing the next.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.functions.columns import as_date, clean_text, on_utc_day, on_utc_days, saturdays, signal_label
from ridgeline.operators import portfolio as pf
from ridgeline.operators import quotes as quote_ops
from ridgeline.operators import screens
from ridgeline.operators import signals as sig
from ridgeline.operators.quality import LENGTH_LIMITS, SIDES, count_breaches
from ridgeline.operators.universe import COLUMNS as CONSTITUENT_COLUMNS
from ridgeline.plans.common import Inputs
from ridgeline.plans.loading import ACCEPTED_UNIVERSE_SQL, CLEAN_BARS_SQL
from ridgeline.session import cut_lineage, new_run_dir
from ridgeline.sources.pages import extract_quotes
from ridgeline.sources.store import RunLog, null_safe_anti_join, read_changes, read_or_empty, read_partitions, replace_partitions


class CheckFailed(RuntimeError):
    """A stored table breached one of its data assertions."""


# ----------------------------------------------------------------------------
# Screens and rankings
# ----------------------------------------------------------------------------


def near_high_screen(spark: SparkSession, root: str, run_date=quote_ops.DEFAULT_RUN_DATE, n: int = 20) -> DataFrame:
    """The first weekly buy list of one Saturday: the ``n`` stocks closest to their high in currency, within 5%."""
    inp = Inputs(spark, root)
    run_date = as_date(run_date)
    day_pages = inp.raw("quote_pages").filter(on_utc_day("fetched_at", run_date))
    quotes = quote_ops.weekly_quotes(inp.universe, extract_quotes(day_pages), run_date)
    return screens.near_high_screen(quotes, n)


def store_rankings(inp: Inputs, path: str) -> DataFrame:
    """Rank every scrape Saturday's quotes by gap and write one partition per run date.

    Rerunning replaces the rows of every scrape Saturday, also where none qualifies any more.
    """
    ranks = screens.rankings(quote_ops.quoted_weekly(inp.universe, inp.page_quotes))
    replace_partitions(ranks, path, ["updatedat"], quote_ops.scrape_dates(inp.raw("quote_pages").select("fetched_at")))
    return read_partitions(inp.spark, path, schemas.RANKINGS, ["updatedat"])


def append_rankings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The full ranking history of every weekly run, one partition per run date."""
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "append_rankings")
    return store_rankings(inp, f"{store}/rankings")


def _scrape_runs(inp: Inputs) -> DataFrame:
    return sig.index_runs(quote_ops.scrape_dates(inp.raw("quote_pages").select("fetched_at")))


def _days_frame(spark: SparkSession, days: list) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "updatedat date")


def _scrape_days(inp: Inputs, until=None) -> list:
    """The scrape Saturdays in order, one value per week, up to ``until``."""
    days = [r.updatedat for r in quote_ops.scrape_dates(inp.raw("quote_pages").select("fetched_at")).orderBy("updatedat").collect()]
    return [d for d in days if until is None or d <= as_date(until)]


def _quotes_of(inp: Inputs, days: list) -> DataFrame:
    """Quoted constituents of some scrape Saturdays; the pages of other days are not parsed."""
    return quote_ops.quoted_weekly(inp.universe, extract_quotes(inp.raw("quote_pages").filter(on_utc_days("fetched_at", days))))


class _Replay:
    """Stored rankings plus the listings of every run, shared by the replay jobs.

    The first call ranks all Saturdays in one job.  Later calls with the same
    ``store`` parse and rank only those that it does not hold yet; rankings of
    completed Saturdays stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None, job: str, until=None):
        self.inp = Inputs(spark, root)
        self.store = store or new_run_dir(spark, job)
        path, log = f"{self.store}/rankings", RunLog(spark, f"{self.store}/_ranked")
        self.days = _scrape_days(self.inp, until)
        done = set(log.completed())
        pending = [d for d in self.days if d not in done]
        if pending:
            replace_partitions(screens.rankings(_quotes_of(self.inp, pending)), path, ["updatedat"], _days_frame(spark, pending))
            log.record(*pending)
        self.rankings = (
            read_partitions(spark, path, schemas.RANKINGS, ["updatedat"]).filter(F.col("updatedat").isin(self.days))
            if self.days
            else spark.createDataFrame([], schemas.RANKINGS)
        )
        self.runs = cut_lineage(sig.index_runs(_days_frame(spark, self.days)))
        self.listed = sig.listings(self.rankings, self.runs)

    def signals(self, day=None) -> DataFrame:
        """The signal table after the last run, or after that of ``day``."""
        if day is None:
            return sig.replay_signals(self.listed, self.runs)
        runs = self.runs.filter(F.col("run_date") <= F.lit(day))
        return sig.replay_signals(sig.listings(self.rankings.filter(F.col("updatedat") <= F.lit(day)), runs), runs)


def signal_checks(signals: DataFrame) -> DataFrame:
    """The signal table's assertions: no NULL in six columns and an accepted side."""
    cols = ("symbol", "company", "ltp", "yearlyhigh", "updatedat", "buyorsell")
    parts = [
        signals.filter(F.col(c).isNull()).select(
            F.lit("not_null").alias("check_name"), F.lit("signals").alias("table_name"), F.lit(c).alias("column_name"), "symbol"
        )
        for c in cols
    ]
    parts.append(
        signals.filter(F.col("buyorsell").isNotNull() & ~F.col("buyorsell").isin(*SIDES)).select(
            F.lit("accepted_side").alias("check_name"), F.lit("signals").alias("table_name"), F.lit("buyorsell").alias("column_name"), "symbol"
        )
    )
    return reduce(DataFrame.unionByName, parts).groupBy("check_name", "table_name", "column_name", "symbol").agg(
        F.count("*").alias("n_rows")
    )


def weekly_signal_run(spark: SparkSession, root: str, store: str | None = None, until=None) -> DataFrame:
    """The stored signal table after replaying every scrape Saturday, or those up to ``until``.

    Rankings are appended per run date, the signals of all runs are computed
    in one job, checked (no NULL column, side buy or sell) and stored.  With a
    ``store``, completed Saturdays are neither parsed nor ranked again.
    """
    rp = _Replay(spark, root, store, "weekly_signal_run", until)
    rp.signals().write.mode("overwrite").parquet(f"{rp.store}/signals")
    stored = spark.read.schema(schemas.SIGNALS).parquet(f"{rp.store}/signals")
    if count_breaches(signal_checks(stored)):
        raise CheckFailed("stored signals breach their checks")
    return stored


def weekly_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every run's trade list: buys for entrants, sells re-emitted for rows whose symbol is off the list."""
    rp = _Replay(spark, root, store, "weekly_changes")
    return sig.replay_changes(rp.listed, rp.runs)


def open_positions(spark: SparkSession, root: str, on=None, store: str | None = None) -> DataFrame:
    """Open buy signals after the latest weekly run, optionally only those dated ``on``."""
    return sig.open_positions(weekly_signal_run(spark, root, store), as_date(on))


def signal_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Dated entries and exits of the weekly list for all scrape Saturdays."""
    rp = _Replay(spark, root, store, "signal_events")
    return sig.signal_events(rp.listed, rp.runs)


def signal_snapshot(spark: SparkSession, root: str, store: str | None = None, until=None) -> DataFrame:
    """Type-2 history of the signal table with a snapshot after every weekly run.

    The history of all runs is computed in one job.  If ``store`` holds one, the
    snapshots since then are merged into it one by one, each adding only the versions
    that it opens or closes; a call without new runs changes nothing.
    """
    rp = _Replay(spark, root, store, "signal_snapshot", until)
    path, log = f"{rp.store}/signal_history", RunLog(spark, f"{rp.store}/_snapshots")
    done = set(log.completed())
    pending = [d for d in rp.days if d not in done]
    if pending and not done:
        _store_changes(sig.replay_snapshot(rp.listed, rp.runs), path, pending[-1])
        log.record(*pending)
    elif pending:
        for day in pending:
            _merge_snapshot(spark, path, rp.signals(day), day)
            log.record(day)
    if not rp.days:
        return spark.createDataFrame([], schemas.SIGNAL_HISTORY)
    return read_changes(spark, path, schemas.SIGNAL_HISTORY, VERSION_KEY, rp.days[-1])


def constituent_checks(raw: DataFrame) -> DataFrame:
    """The universe's assertions on the list as delivered, one row per check, column and symbol."""
    rows = raw.select(*[clean_text(c).alias(c) for c in CONSTITUENT_COLUMNS])
    distinct_per_symbol = rows.distinct().filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count("*").alias("v"))
    dup_symbols = distinct_per_symbol.filter("v > 1").select("symbol")
    key = ["check_name", "table_name", "column_name", "symbol"]
    tagged = [
        rows.join(dup_symbols, "symbol", "left_semi").select(F.lit("unique_symbol").alias("check_name"), F.lit("symbol").alias("column_name"), "symbol"),
        rows.filter(F.col("symbol").isNull()).select(F.lit("not_null_symbol").alias("check_name"), F.lit("symbol").alias("column_name"), "symbol"),
        rows.filter(F.col("company").isNull()).select(F.lit("not_null_company").alias("check_name"), F.lit("company").alias("column_name"), "symbol"),
    ]
    for c in ("symbol", "company", "industry"):
        tagged.append(
            rows.filter(F.char_length(c) > LENGTH_LIMITS[c]).select(F.lit("length").alias("check_name"), F.lit(c).alias("column_name"), "symbol")
        )
    return (
        reduce(DataFrame.unionByName, tagged)
        .withColumn("table_name", F.lit("constituents"))
        .groupBy(*key)
        .agg(F.count("*").alias("n_rows"))
    )


def data_quality_checks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The ten data assertions on the delivered universe and the final weekly signals; empty means pass."""
    inp = Inputs(spark, root)
    signals = weekly_signal_run_unchecked(spark, root, store)
    return constituent_checks(inp.raw("constituents")).unionByName(signal_checks(signals))


def weekly_signal_run_unchecked(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _Replay(spark, root, store, "weekly_signal_run").signals()


# ----------------------------------------------------------------------------
# The same replay over quotes derived from daily bars
# ----------------------------------------------------------------------------


def quotes_from_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly quote snapshots for every Saturday of the bar history."""
    return quote_ops.quotes_from_bars(Inputs(spark, root).bars)


def _bar_ranking_rows(inp: Inputs) -> DataFrame:
    q = quote_ops.quotes_from_bars(inp.bars).join(inp.universe.select("symbol", "company"), "symbol")
    return screens.rankings(q.withColumnRenamed("as_of", "updatedat"))


def _bar_rankings(inp: Inputs, path: str) -> DataFrame:
    span = inp.bars.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    every = span.select(F.explode(saturdays(F.next_day(F.date_sub("lo", 1), "Sat"), F.date_sub(F.next_day("hi", "Sat"), 7))).alias("updatedat"))
    replace_partitions(_bar_ranking_rows(inp), path, ["updatedat"], every)
    return read_partitions(inp.spark, path, schemas.RANKINGS, ["updatedat"])


def rankings_from_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Gap ranking of every Saturday of the bar history, stored partitioned by date."""
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "rankings_from_bars")
    return _bar_rankings(inp, f"{store}/rankings")


def near_high_breadth_from_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per Saturday of the bar history: how many quoted constituents sit within 5% of their 52-week high.

    Market breadth for the weekly screen over years of history: the share of
    symbols that pass the candidate rules (price band, below the high) and the
    5% test on the bar-derived weekly quotes, one row per Saturday.
    """
    inp = Inputs(spark, root)
    return screens.near_high_breadth(quote_ops.quotes_from_bars(inp.bars), ["as_of"])


def bar_replay(spark: SparkSession, root: str):
    """Listings and runs of the whole bar history.

    The ranking rows are an intermediate here, read twice (run dates and the
    per-date cut), so they are checkpointed rather than written as a table
    with one partition per date.
    """
    inp = Inputs(spark, root)
    ranks = cut_lineage(_bar_ranking_rows(inp))
    runs = cut_lineage(sig.index_runs(ranks.select("updatedat")))
    return sig.listings(ranks, runs), runs


def signal_events_from_bars(spark: SparkSession, root: str) -> DataFrame:
    """Entries and exits of the weekly top-20 list for every Saturday of the bar history."""
    listed, runs = bar_replay(spark, root)
    return sig.signal_events(listed, runs)


def signal_holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every spell a symbol spent on the weekly list over the bar history."""
    listed, runs = bar_replay(spark, root)
    return sig.holding_periods(sig.listing_events(listed, runs), runs)


# ----------------------------------------------------------------------------
# The fixed-size list, one date at a time
# ----------------------------------------------------------------------------


def fixed_size_rebalance(spark: SparkSession, root: str, size: int = pf.FIXED_SIZE, store: str | None = None) -> DataFrame:
    """Keep a list of ``size`` holdings week by week; each date is written before the next starts.

    A stop leaves the completed dates in the run log; calling again with the
    same ``store`` resumes after the last written date.
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "fixed_size_rebalance")
    out_path, log = f"{store}/portfolio", RunLog(spark, f"{store}/_runs")
    staged, staged_log = f"{store}/weekly_quotes", RunLog(spark, f"{store}/_staged")
    dates = _scrape_days(inp)
    parsed = set(staged_log.completed())
    missing = [d for d in dates if d not in parsed]
    if missing:
        replace_partitions(_quotes_of(inp, missing), staged, ["updatedat"], _days_frame(spark, missing))
        staged_log.record(*missing)
    done = set(log.completed())
    universe = cut_lineage(inp.universe.select("company", "symbol"))
    previous = None
    for day in dates:
        if day not in done:
            todays = read_partitions(spark, staged, schemas.QUOTES, ["updatedat"]).filter(F.col("updatedat") == F.lit(day)).select("symbol", "ltp", "yearlyhigh")
            quotes = universe.join(todays, "symbol", "left")
            if previous is None:
                held = spark.createDataFrame([], "symbol string")
            else:
                held = read_or_empty(spark, out_path, schemas.PORTFOLIO).filter(
                    (F.col("updatedat") == F.lit(previous)) & (F.col("buyorsell") == "buy")
                )
            rows = pf.fixed_size_step(quotes, held, day, size)
            replace_partitions(rows.select(*schemas.PORTFOLIO.fieldNames()), out_path, ["updatedat"])
            log.record(day)
        previous = day
    return read_or_empty(spark, out_path, schemas.PORTFOLIO).select(*schemas.PORTFOLIO.fieldNames())


def fixed_size_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Dated entries and exits of the fixed-size list; a holding that is kept gives no row."""
    rows = fixed_size_rebalance(spark, root, store=store)
    runs = cut_lineage(_scrape_runs(Inputs(spark, root)))
    held = rows.filter(F.col("buyorsell") == "buy").select("symbol", F.col("updatedat").alias("run_date")).join(runs, "run_date")
    return sig.signal_events(held, runs)


def signal_report_lines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Report lines ``company - (symbol) - (side)`` for the newest date of the fixed-size list."""
    rows = fixed_size_rebalance(spark, root, store=store)
    newest = rows.agg(F.max("updatedat").alias("updatedat"))
    return rows.join(newest, "updatedat", "left_semi").select("symbol", "updatedat", signal_label().alias("label"))


# ----------------------------------------------------------------------------
# The incremental weekly entry point
# ----------------------------------------------------------------------------


SIGNAL_KEY = ["symbol", "updatedat"]
VERSION_KEY = ["symbol", "valid_from"]


def _store_changes(rows: DataFrame, path: str, day) -> None:
    """Store what the run of ``day`` changes in a table; running it again replaces them."""
    day = F.lit(day).cast("date")
    replace_partitions(rows.withColumn("run_date", day), path, ["run_date"], rows.sparkSession.range(1).select(day.alias("run_date")))


def _merge_snapshot(spark: SparkSession, path: str, signals: DataFrame, day, previous: bool = True) -> None:
    """Merge the signals of ``day`` into the stored history, writing only versions that are new or now closed."""
    history = read_changes(spark, path, schemas.SIGNAL_HISTORY, VERSION_KEY, day - dt.timedelta(days=1)) if previous else None
    merged = sig.snapshot_signals(history, signals)
    _store_changes(merged if history is None else null_safe_anti_join(merged, history, schemas.SIGNAL_HISTORY.fieldNames()), path, day)


def _apply_weekly_run(inp: Inputs, store: str, universe: DataFrame, day, previous) -> None:
    """One Saturday applied to stored state; the run is recorded only after every output is written."""
    spark = inp.spark
    lit_day = F.lit(day).cast("date")
    today = spark.range(1).select(lit_day.alias("updatedat"), lit_day.alias("run_date"))
    pages = extract_quotes(inp.raw("quote_pages").filter(on_utc_day("fetched_at", day)))
    replace_partitions(quote_ops.weekly_quotes(universe, pages, day), f"{store}/quotes", ["updatedat"], today)
    quotes = read_partitions(spark, f"{store}/quotes", schemas.QUOTES, ["updatedat"]).filter(F.col("updatedat") == lit_day)
    replace_partitions(screens.rankings(quotes), f"{store}/rankings", ["updatedat"], today)
    ranks = read_partitions(spark, f"{store}/rankings", schemas.RANKINGS, ["updatedat"]).filter(F.col("updatedat") <= lit_day)
    current = sig.current_list(ranks)
    path = f"{store}/signals"
    stored = None if previous is None else read_changes(spark, path, schemas.SIGNALS, SIGNAL_KEY, previous)
    changes = sig.weekly_changes(current, stored)
    _store_changes(changes if stored is None else null_safe_anti_join(changes, stored, schemas.SIGNALS.fieldNames()), path, day)
    signals = read_changes(spark, path, schemas.SIGNALS, SIGNAL_KEY, day)
    if count_breaches(signal_checks(signals)):
        raise CheckFailed(f"signals of {day} breach their checks")
    _merge_snapshot(spark, f"{store}/signal_history", signals, day, previous is not None)


def weekly_run_for_date(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """The weekly entry point: bring stored state up to ``run_date`` and return its signals.

    Every scrape Saturday up to ``run_date`` (default: the latest) that is not
    yet recorded as completed is applied in order: load and validate the
    universe, extract that day's pages, replace the day's quotes and rankings
    partitions, upsert the signals, merge the snapshot history (both kept as the
    changes of each run), check the signals and record the run.  A stop
    between runs resumes at the first run not completed, and a completed run
    is never applied again.
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "weekly_run_for_date")
    log = RunLog(spark, f"{store}/_runs")
    days = _scrape_days(inp, run_date)
    from ridgeline.plans.loading import load_constituents

    universe = load_constituents(spark, root, store=f"{store}/constituents").select("company", "industry", "symbol")
    done = set(log.completed())
    previous = None
    for day in days:
        if day not in done:
            _apply_weekly_run(inp, store, universe, day, previous)
            log.record(day)
        previous = day
    if previous is None:
        return spark.createDataFrame([], schemas.SIGNALS)
    return read_changes(spark, f"{store}/signals", schemas.SIGNALS, SIGNAL_KEY, previous)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, registered under their names.
# ----------------------------------------------------------------------------

QUOTES_FROM_BARS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
span AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM b),
sat AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) = 6
),
w AS (
  SELECT s.as_of, b.symbol, b.trade_date, b.close, b.high, b.low
  FROM sat s JOIN b ON b.trade_date <= s.as_of AND b.trade_date > s.as_of - INTERVAL 365 DAYS
)
SELECT symbol, as_of, max(trade_date) AS last_trade_date,
       arg_max(struct_pack(c := close, h := high), trade_date).c AS ltp,
       arg_max(struct_pack(c := close, h := high), trade_date).h AS day_high,
       max(high) AS yearlyhigh, min(low) AS yearlylow
FROM w GROUP BY symbol, as_of
"""

NEAR_HIGH_BREADTH_FROM_BARS_SQL = f"""
WITH q AS ({QUOTES_FROM_BARS_SQL}),
f AS (
  SELECT as_of,
         ltp IS NOT NULL AND yearlyhigh IS NOT NULL AS quoted,
         ltp IS NOT NULL AND yearlyhigh IS NOT NULL AND ltp > 20 AND ltp < 50000
           AND yearlyhigh - ltp > 0 AND (yearlyhigh - ltp) * 100 <= 5 * ltp AS near
  FROM q
),
a AS (SELECT as_of, count(*) FILTER (WHERE quoted) AS n_quoted, count(*) FILTER (WHERE near) AS n_near FROM f GROUP BY as_of)
SELECT as_of, n_quoted::BIGINT AS n_quoted, n_near::BIGINT AS n_near, n_near::DOUBLE / n_quoted::DOUBLE AS share
FROM a WHERE n_quoted > 0
"""

RANKINGS_FROM_BARS_SQL = f"""
WITH q AS ({QUOTES_FROM_BARS_SQL}),
u AS ({ACCEPTED_UNIVERSE_SQL}),
c AS (SELECT q.*, u.company FROM q JOIN u USING (symbol)
      WHERE ltp IS NOT NULL AND yearlyhigh IS NOT NULL AND ltp > 20 AND ltp < 50000 AND yearlyhigh - ltp > 0)
SELECT symbol, company, ltp, yearlyhigh, as_of AS updatedat,
       (rank() OVER (PARTITION BY as_of ORDER BY yearlyhigh - ltp))::BIGINT AS diff_rank
FROM c
"""
