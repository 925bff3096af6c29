"""The weekly buy/sell list: current lists, changes, upserts, events and snapshots.

Two forms are provided.  The step operators (:func:`current_list`,
:func:`weekly_changes`, :func:`upsert_signals`, :func:`snapshot_signals`)
apply one weekly run to stored state.  The replay operators compute the same
results for every run date in one job, without a loop over weeks.

Replay rests on one fact: after any run, the symbols holding a stored ``buy``
are exactly the symbols on that run's current list.  So a run's buys are the
current rows of symbols absent from the previous list (entries), and its sells
are all stored rows of symbols absent from this list.  The current list of run
k is the first n near-high rows ordered by date descending, then rank and
symbol, among all rankings up to k.  A row at place p of its own date's list
therefore stays on the current list while fewer than n - p + 1 qualifying rows
of later dates have appeared; with a running count of each date's qualifying
rows that gives every row an interval of runs, found with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.operators.screens import LIST_SIZE, NEAR_PCT, listed_per_date, tag_signal

SIGNAL_COLUMNS = ("symbol", "company", "ltp", "yearlyhigh", "updatedat", "diff_rank", "buyorsell")
RANK_COLUMNS = ("symbol", "company", "ltp", "yearlyhigh", "updatedat", "diff_rank")


# ----------------------------------------------------------------------------
# One weekly run applied to stored state.
# ----------------------------------------------------------------------------


def order_rankings(rankings: DataFrame) -> DataFrame:
    """Rankings to be read from the top: the newest date first, on each date the smallest gap first."""
    return rankings.orderBy(F.desc("updatedat"), "diff_rank", "symbol")


def current_list(rankings: DataFrame, n: int = LIST_SIZE, pct: float = NEAR_PCT, latest_only: bool = False) -> DataFrame:
    """The current list over a ranking history: near-high rows, newest date first, first ``n``.

    Older dates fill the list when the newest has fewer than ``n`` qualifying
    rows, unless ``latest_only``.  Each date is first cut to its own ``n`` best
    rows, so the final sort handles at most ``n`` rows per date.
    """
    cut = listed_per_date(rankings, n, pct)
    if latest_only:
        newest = rankings.agg(F.max("updatedat").alias("updatedat"))
        cut = cut.join(newest, "updatedat", "left_semi")
    return order_rankings(cut).limit(n).select(*RANK_COLUMNS)


def open_positions(signals: DataFrame, on=None) -> DataFrame:
    """Stored ``buy`` rows, optionally only those dated ``on``."""
    out = signals.filter(F.col("buyorsell") == "buy")
    if on is not None:
        out = out.filter(F.col("updatedat") == F.lit(on).cast("date"))
    return out


def exits(signals: DataFrame, current: DataFrame) -> DataFrame:
    """Every stored row, buy or sell, whose symbol is off the current list, as a sell."""
    return tag_signal(signals.join(current.select("symbol").distinct(), "symbol", "left_anti"), "sell")


def entries(current: DataFrame, signals: DataFrame) -> DataFrame:
    """Current rows whose symbol has no stored buy, as buys."""
    held = open_positions(signals).select("symbol").distinct()
    return tag_signal(current.join(held, "symbol", "left_anti"), "buy")


def weekly_changes(current: DataFrame, signals: DataFrame | None) -> DataFrame:
    """The changes one run applies: all current rows as buys at the first run, else exits and entries."""
    if signals is None:
        return tag_signal(current, "buy").distinct()
    return exits(signals, current).unionByName(entries(current, signals)).distinct()


def upsert_signals(signals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Replace stored rows with the same (symbol, updatedat) and insert the rest."""
    if signals is None:
        return changes.select(*SIGNAL_COLUMNS)
    kept = signals.join(changes.select("symbol", "updatedat"), ["symbol", "updatedat"], "left_anti")
    return kept.select(*SIGNAL_COLUMNS).unionByName(changes.select(*SIGNAL_COLUMNS))


def latest_signal_per_symbol(signals: DataFrame) -> DataFrame:
    """Per symbol, its stored row with the greatest updatedat."""
    best = F.max_by(F.struct(*[F.col(c) for c in SIGNAL_COLUMNS]), "updatedat").alias("r")
    return signals.groupBy("symbol").agg(best).select(*[F.col(f"r.{c}").alias(c) for c in SIGNAL_COLUMNS])


def snapshot_signals(history: DataFrame | None, signals: DataFrame) -> DataFrame:
    """Merge one snapshot of the signal table into its type-2 history, keyed by symbol.

    A symbol's newest row opens a version when the symbol has none, or when
    its updatedat is later than the open version's valid_from, which then
    closes.  A changed side on the same updatedat makes no version, and symbols
    absent from the signals keep their open version.  Merging the same
    signals twice changes nothing.
    """
    latest = latest_signal_per_symbol(signals)
    fresh = latest.select(*SIGNAL_COLUMNS, F.col("updatedat").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if history is None:
        return fresh
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    probe = latest.select("symbol", F.col("updatedat").alias("_new_from"))
    joined = open_.join(probe, "symbol", "left")
    moved = F.col("_new_from").isNotNull() & (F.col("valid_from") < F.col("_new_from"))
    reopened = joined.select(
        *SIGNAL_COLUMNS, "valid_from", F.when(moved, F.col("_new_from")).otherwise(F.col("valid_to")).alias("valid_to")
    )
    starts = fresh.join(open_.select("symbol", "valid_from").withColumnRenamed("valid_from", "_open_from"), "symbol", "left")
    new_versions = starts.filter(F.col("_open_from").isNull() | (F.col("_open_from") < F.col("valid_from"))).drop("_open_from")
    return closed.unionByName(reopened).unionByName(new_versions)


# ----------------------------------------------------------------------------
# Replay of all runs in one job.
# ----------------------------------------------------------------------------


def index_runs(run_dates: DataFrame) -> DataFrame:
    """Run dates numbered 1, 2, ... in date order.

    One row per run date: a calendar-sized table, so the single ordered window is cheap.
    """
    return run_dates.select(F.col("updatedat").alias("run_date")).distinct().withColumn(
        "k", F.row_number().over(Window.orderBy("run_date"))
    )


def last_run(runs: DataFrame) -> int:
    """Number of runs (one small aggregate over the calendar-sized run table)."""
    value = runs.agg(F.max("k").alias("k")).first()["k"]
    return int(value or 0)


def listings(rankings: DataFrame, runs: DataFrame, n: int = LIST_SIZE, pct: float = NEAR_PCT) -> DataFrame:
    """Every (run k, ranking row) pair such that the row is on run k's current list.

    Adds ``k`` to the ranking columns.  The output has at most ``n`` rows per run.
    """
    cut = listed_per_date(rankings, n, pct).join(runs.withColumnRenamed("run_date", "updatedat"), "updatedat")
    counts = runs.join(cut.groupBy("k").agg(F.count("*").alias("c")), "k", "left").fillna(0, ["c"])
    cum = counts.withColumn("cum", F.sum("c").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)))
    last_k = last_run(runs)
    rows = cut.join(cum.select("k", "c", "cum"), "k").withColumn("slot", F.col("cum") - F.col("c") + F.col("pos"))
    # The row leaves the list at the run that owns slot cum + n - pos + 1.
    rows = rows.withColumn("leave_slot", F.col("cum") + F.lit(n) - F.col("pos") + 1)
    slot_owner = rows.select(F.col("slot").alias("leave_slot"), F.col("k").alias("leave_k"))
    spans = rows.join(slot_owner, "leave_slot", "left")
    end_k = F.coalesce(F.col("leave_k") - 1, F.lit(last_k))
    return spans.select(*RANK_COLUMNS, F.explode(F.sequence(F.col("k"), end_k)).alias("k"))


def listing_events(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """Entries and exits per symbol and run: ``symbol, k, event``.

    A symbol enters when listed at k but not at k - 1 (every listed symbol
    enters at the first run) and exits when listed at k - 1 but not at k.
    """
    last_k = last_run(runs)
    on_list = listed.select("symbol", "k").distinct()
    w = Window.partitionBy("symbol").orderBy("k")
    marked = on_list.withColumn("prev_k", F.lag("k").over(w)).withColumn("next_k", F.lead("k").over(w))
    entered = marked.filter(F.col("prev_k").isNull() | (F.col("prev_k") < F.col("k") - 1)).select(
        "symbol", "k", F.lit("entry").alias("event")
    )
    left = (
        marked.filter(F.col("next_k").isNull() | (F.col("next_k") > F.col("k") + 1))
        .filter(F.col("k") < F.lit(last_k))
        .select("symbol", (F.col("k") + 1).alias("k"), F.lit("exit").alias("event"))
    )
    return entered.unionByName(left)


def signal_events(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """Dated entries and exits: ``symbol, run_date, event``."""
    return listing_events(listed, runs).join(runs, "k").select("symbol", "run_date", "event")


def _bought(listed: DataFrame, events: DataFrame) -> DataFrame:
    """Rows inserted as buys: listed rows at runs where their symbol entered."""
    entry_runs = events.filter(F.col("event") == "entry").select("symbol", "k")
    return listed.join(entry_runs, ["symbol", "k"], "left_semi")


def replay_signals(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """The stored signal table after the last run.

    A stored row is ``buy`` when its symbol has not exited since the last run at
    which the row was bought, else ``sell``; values come from its ranking row.
    """
    events = listing_events(listed, runs)
    bought = _bought(listed, events).groupBy(*RANK_COLUMNS).agg(F.max("k").alias("bought_k"))
    last_exit = events.filter(F.col("event") == "exit").groupBy("symbol").agg(F.max("k").alias("exit_k"))
    side = F.when(F.col("exit_k").isNull() | (F.col("exit_k") < F.col("bought_k")), F.lit("buy")).otherwise(F.lit("sell"))
    return bought.join(last_exit, "symbol", "left").select(*RANK_COLUMNS, side.alias("buyorsell"))


def replay_changes(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """The changes every run applies before its upsert: ``run_date`` plus the signal columns.

    Buys are entry rows.  Sells re-emit every stored row of a symbol at each
    run it is off the list, from the run after the row was first stored.
    """
    events = listing_events(listed, runs)
    last_k = last_run(runs)
    buys = _bought(listed, events).select(*RANK_COLUMNS, "k", F.lit("buy").alias("buyorsell"))
    stored = buys.groupBy(*RANK_COLUMNS).agg(F.min("k").alias("first_k"))
    w = Window.partitionBy("symbol").orderBy("k")
    off = (
        events.withColumn("next_k", F.lead("k").over(w))
        .filter(F.col("event") == "exit")
        .select("symbol", F.col("k").alias("off_from"), F.coalesce(F.col("next_k") - 1, F.lit(last_k)).alias("off_to"))
    )
    sells = (
        stored.join(off, "symbol")
        .filter(F.col("off_from") > F.col("first_k"))
        .select(*RANK_COLUMNS, F.explode(F.sequence("off_from", "off_to")).alias("k"), F.lit("sell").alias("buyorsell"))
    )
    return buys.unionByName(sells).join(runs, "k").select("run_date", *SIGNAL_COLUMNS)


def replay_snapshot(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """Type-2 history of the signal table after snapshots taken at every run.

    A symbol's version changes only when its newest stored updatedat grows,
    which happens only at runs where it enters and the newest row is bought
    then; every version therefore carries that row with side ``buy``.
    """
    events = listing_events(listed, runs)
    bought = _bought(listed, events)
    per_run = bought.groupBy("symbol", "k").agg(F.max("updatedat").alias("u"))
    w = Window.partitionBy("symbol").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    running = per_run.withColumn("m", F.max("u").over(w)).select("symbol", F.col("m").alias("updatedat")).distinct()
    vw = Window.partitionBy("symbol").orderBy("updatedat")
    versions = running.withColumn("valid_to", F.lead("updatedat").over(vw))
    rows = bought.select(*RANK_COLUMNS).distinct()
    return versions.join(rows, ["symbol", "updatedat"]).select(
        *RANK_COLUMNS, F.lit("buy").alias("buyorsell"), F.col("updatedat").alias("valid_from"), "valid_to"
    )


def holding_periods(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Every spell on the list: entry date, exit date (NULL when open) and runs held."""
    last_k = last_run(runs)
    w = Window.partitionBy("symbol").orderBy("k")
    marked = events.withColumn("next_k", F.lead("k").over(w)).withColumn("next_event", F.lead("event").over(w))
    spells = marked.filter(F.col("event") == "entry")
    exit_k = F.when(F.col("next_event") == "exit", F.col("next_k"))
    weeks = F.coalesce(exit_k - F.col("k"), F.lit(last_k) - F.col("k") + 1)
    out = spells.select("symbol", "k", exit_k.alias("exit_k"), weeks.cast("bigint").alias("weeks_held"))
    entry_dates = runs.select(F.col("k"), F.col("run_date").alias("entry_date"))
    exit_dates = runs.select(F.col("k").alias("exit_k"), F.col("run_date").alias("exit_date"))
    return out.join(entry_dates, "k").join(exit_dates, "exit_k", "left").select("symbol", "entry_date", "exit_date", "weeks_held")

