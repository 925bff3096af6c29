"""Vendor daily bars: cleaning, quality report and per-bar time-series features.

Per-symbol windows here are bounded by the calendar: after cleaning a symbol
has at most one bar per trading day, so a window partition holds a few
thousand rows however large the table grows.  The work scales with the number
of symbols, which Spark spreads over tasks by hashing the symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.columns import log_return, strip_vendor_suffix

BAR_VALUES = ("open", "high", "low", "close", "volume")
# Among different bars of one (symbol, trade_date), the winner is the greatest by these, NULL lowest.
WINNER_ORDER = ("close", "high", "low", "open", "volume")


def with_symbol(raw: DataFrame) -> DataFrame:
    """Vendor bars with the exchange symbol: the ticker minus one trailing vendor suffix."""
    return raw.withColumn("symbol", strip_vendor_suffix("ticker"))


def known_bars(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars whose symbol is an accepted constituent (exact match)."""
    return with_symbol(raw).join(universe.select("symbol"), "symbol", "left_semi")


def unknown_bars(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of tickers that map to no accepted constituent, for the quarantine."""
    return with_symbol(raw).join(universe.select("symbol"), "symbol", "left_anti").withColumn(
        "reason", F.lit("unknown_ticker")
    )


def clean_bars(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date) of accepted symbols, values as delivered.

    Exact repeats collapse; among different rows of one key the greatest by
    close, high, low, open, volume wins, NULL counting lowest.  ``max`` over a
    struct orders exactly that way and aggregates map-side before the shuffle.
    """
    winner = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    return (
        known_bars(raw, universe)
        .groupBy("symbol", "trade_date")
        .agg(winner)
        .select("symbol", "trade_date", *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES])
    )


def clean_bars_flagged(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """:func:`clean_bars` plus ``conflicting``: whether the key arrived as more than one distinct row.

    One aggregation gives both: the key's rows differ exactly when the least
    and the greatest of its full rows (ticker included) differ, and ``min`` /
    ``max`` combine map-side like the winner, so the bars shuffle once.
    """
    winner = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    full_row = F.struct(*[F.col(c) for c in ("ticker",) + BAR_VALUES])
    return (
        known_bars(raw, universe)
        .groupBy("symbol", "trade_date")
        .agg(winner, F.min(full_row).alias("lo"), F.max(full_row).alias("hi"))
        .select(
            "symbol", "trade_date", *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
            (F.col("lo") != F.col("hi")).alias("conflicting"),
        )
    )


def bars_quality_report(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Per vendor ticker: repeats, conflicting dates, missing closes, impossible ranges, and mapping.

    The bars are hash-partitioned once by (ticker, trade_date); the distinct-row
    and per-date aggregations both reuse that partitioning, and the final
    per-ticker aggregation combines map-side.
    """
    cols = ["ticker", "trade_date", *BAR_VALUES]
    distinct_rows = raw.repartition("ticker", "trade_date").groupBy(*cols).agg(F.count("*").alias("copies"))
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    all_present = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    bad = all_present & ((l > F.least(o, c)) | (h < F.greatest(o, c)))
    per_date = distinct_rows.groupBy("ticker", "trade_date").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.count_if(c.isNull()).alias("n_null_close"),
        F.count_if(bad).alias("n_bad_range"),
    )
    per_ticker = per_date.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count_if(F.col("n_distinct") > 1).alias("n_conflicts"),
        F.sum("n_null_close").alias("n_null_close"),
        F.sum("n_bad_range").alias("n_bad_range"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    known = universe.select(F.col("symbol").alias("_sym"), F.lit(True).alias("_known"))
    return (
        per_ticker.withColumn("_sym", strip_vendor_suffix("ticker"))
        .join(known, "_sym", "left")
        .select(
            "ticker",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeats"),
            F.col("n_conflicts").cast("bigint").alias("n_conflicts"),
            F.col("n_null_close").cast("bigint").alias("n_null_close"),
            F.col("n_bad_range").cast("bigint").alias("n_bad_range"),
            "first_date",
            "last_date",
            F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        )
    )


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("trade_date")


def log_returns(bars: DataFrame) -> DataFrame:
    """ln(close / previous bar's close) per symbol, whatever the gap in days.

    NULL for a symbol's first bar, for a NULL close on either side (never
    bridged) and for a zero previous close.
    """
    prev = F.lag("close").over(_by_symbol())
    return bars.select("symbol", "trade_date", log_return(F.col("close"), prev).alias("log_ret"))


def trailing_return(bars: DataFrame, lookback: int = 250) -> DataFrame:
    """close / close of the bar ``lookback`` bars earlier - 1, counting bars, not days."""
    earlier = F.lag("close", lookback).over(_by_symbol())
    ret = F.when(earlier.cast("double") != 0, F.col("close").cast("double") / earlier.cast("double") - 1.0)
    return bars.select("symbol", "trade_date", ret.alias(f"ret_{lookback}"))


def rolling_52week_range(bars: DataFrame, days: int = 365) -> DataFrame:
    """Greatest high and least low of the symbol's bars in (d - days, d], and the distance below the high."""
    framed = rolling_extremes(bars, days)
    pct = F.when(
        F.col("high_52w").cast("double") != 0,
        ((F.col("high_52w") - F.col("close")) * 100).cast("double") / F.col("high_52w").cast("double"),
    )
    return framed.select("symbol", "trade_date", "high_52w", "low_52w", pct.alias("pct_below_high"))


def rolling_extremes(bars: DataFrame, days: int = 365, value_cols=("high", "low"), carry=("close",)) -> DataFrame:
    """Greatest high and least low over each bar's window (d - days, d], per symbol.

    Calendar blocks of ``days`` days split every window into a suffix of one
    block and a prefix of the next (the van Herk / Gil-Werman decomposition).
    Prefix and suffix extremes are running aggregates from an unbounded
    window start, which Spark computes incrementally, and the suffix at each
    window start is found by a running "last non-NULL" over the union of bars
    and window-start probes.  Work is a few sorts per (symbol, block) instead of
    re-aggregating a ~250-row frame for every bar.

    Returns ``symbol, trade_date, <carry...>, high_52w, low_52w``.
    """
    hi, lo = value_cols
    def block(c):
        return F.floor(F.unix_date(c) / F.lit(days))

    keyed = bars.select("symbol", "trade_date", *carry, hi, lo).withColumn("blk", block(F.col("trade_date")))
    up = Window.partitionBy("symbol", "blk").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("symbol", "blk").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, 0)
    staged = keyed.select(
        "symbol",
        "trade_date",
        *carry,
        "blk",
        F.max(hi).over(up).alias("pre_hi"),
        F.min(lo).over(up).alias("pre_lo"),
        F.max(hi).over(down).alias("suf_hi"),
        F.min(lo).over(down).alias("suf_lo"),
    )
    start = F.date_sub("trade_date", days - 1)
    probes = staged.select(
        "symbol",
        start.alias("key_date"),
        F.lit(1).alias("kind"),
        block(start).alias("kblk"),
        F.lit(None).cast(bars.schema[hi].dataType).alias("suf_hi"),
        F.lit(None).cast(bars.schema[lo].dataType).alias("suf_lo"),
        "trade_date",
        *carry,
        "pre_hi",
        "pre_lo",
    )
    marks = staged.select(
        "symbol",
        F.col("trade_date").alias("key_date"),
        F.lit(0).alias("kind"),
        F.col("blk").alias("kblk"),
        "suf_hi",
        "suf_lo",
        F.lit(None).cast("date").alias("trade_date"),
        *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in carry],
        F.lit(None).cast(bars.schema[hi].dataType).alias("pre_hi"),
        F.lit(None).cast(bars.schema[lo].dataType).alias("pre_lo"),
    )
    # Descending by date with bars ahead of probes on the same date: the last bar seen is the first one >= the start.
    seen = Window.partitionBy("symbol", "kblk").orderBy(F.desc("key_date"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    looked = marks.unionByName(probes).select(
        "kind",
        "symbol",
        "trade_date",
        *carry,
        "pre_hi",
        "pre_lo",
        F.last("suf_hi", ignorenulls=True).over(seen).alias("win_hi"),
        F.last("suf_lo", ignorenulls=True).over(seen).alias("win_lo"),
        F.last(F.when(F.col("kind") == 0, F.col("key_date")), ignorenulls=True).over(seen).alias("_hit"),
    )
    return looked.filter(F.col("kind") == 1).select(
        "symbol",
        "trade_date",
        *carry,
        F.greatest("pre_hi", F.when(F.col("_hit").isNotNull(), F.col("win_hi"))).alias("high_52w"),
        F.least("pre_lo", F.when(F.col("_hit").isNotNull(), F.col("win_lo"))).alias("low_52w"),
    )


def extremes_at(bars: DataFrame, probes: DataFrame, days: int = 365) -> DataFrame:
    """For each probe (symbol, as_of): the last bar, greatest high and least low in (as_of - days, as_of].

    Same block decomposition as :func:`rolling_extremes`, with probe dates that
    need not be trading days.  The suffix lookup (first bar at or after the
    window start, in the start's block) runs first and its result rides on the
    probe rows into the prefix lookup (last bar at or before as_of, in
    as_of's block), so no join is needed.  Probes without a bar in their
    window are dropped.  Returns ``symbol, as_of, last (struct of trade_date,
    close, high), high_w, low_w``.
    """

    def block(c):
        return F.floor(F.unix_date(c) / F.lit(days))

    bar = F.struct("trade_date", "close", "high")
    keyed = bars.select("symbol", "trade_date", "close", "high", "low").withColumn("blk", block(F.col("trade_date")))
    up = Window.partitionBy("symbol", "blk").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("symbol", "blk").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, 0)
    staged = keyed.select(
        "symbol",
        "trade_date",
        "blk",
        F.max("high").over(up).alias("pre_hi"),
        F.min("low").over(up).alias("pre_lo"),
        F.max("high").over(down).alias("suf_hi"),
        F.min("low").over(down).alias("suf_lo"),
        F.max(bar).over(down).alias("suf_last"),
        bar.alias("this_bar"),
    )
    price = bars.schema["high"].dataType
    last_type = staged.schema["suf_last"].dataType

    start = F.date_sub("as_of", days - 1)
    suffix_side = staged.select(
        "symbol", F.col("trade_date").alias("key"), F.lit(0).alias("kind"), F.col("blk").alias("kblk"),
        "suf_hi", "suf_lo", "suf_last", F.lit(None).cast("date").alias("as_of"),
    )
    suffix_probes = probes.select(
        "symbol", start.alias("key"), F.lit(1).alias("kind"), block(start).alias("kblk"),
        F.lit(None).cast(price).alias("suf_hi"), F.lit(None).cast(price).alias("suf_lo"),
        F.lit(None).cast(last_type).alias("suf_last"), "as_of",
    )
    seen_down = Window.partitionBy("symbol", "kblk").orderBy(F.desc("key"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    after_start = (
        suffix_side.unionByName(suffix_probes)
        .select(
            "kind", "symbol", "as_of",
            F.last("suf_hi", ignorenulls=True).over(seen_down).alias("s_hi"),
            F.last("suf_lo", ignorenulls=True).over(seen_down).alias("s_lo"),
            F.last("suf_last", ignorenulls=True).over(seen_down).alias("s_last"),
        )
        .filter(F.col("kind") == 1)
    )
    prefix_side = staged.select(
        "symbol", F.col("trade_date").alias("key"), F.lit(0).alias("kind"), F.col("blk").alias("kblk"),
        "pre_hi", "pre_lo", F.col("this_bar").alias("p_last"), F.lit(None).cast("date").alias("as_of"),
        F.lit(None).cast(price).alias("s_hi"), F.lit(None).cast(price).alias("s_lo"), F.lit(None).cast(last_type).alias("s_last"),
    )
    prefix_probes = after_start.select(
        "symbol", F.col("as_of").alias("key"), F.lit(1).alias("kind"), block(F.col("as_of")).alias("kblk"),
        F.lit(None).cast(price).alias("pre_hi"), F.lit(None).cast(price).alias("pre_lo"),
        F.lit(None).cast(last_type).alias("p_last"), "as_of", "s_hi", "s_lo", "s_last",
    )
    seen_up = Window.partitionBy("symbol", "kblk").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    both = (
        prefix_side.unionByName(prefix_probes)
        .select(
            "kind", "symbol", "as_of", "s_hi", "s_lo", "s_last",
            F.last("pre_hi", ignorenulls=True).over(seen_up).alias("p_hi"),
            F.last("pre_lo", ignorenulls=True).over(seen_up).alias("p_lo"),
            F.last("p_last", ignorenulls=True).over(seen_up).alias("p_last"),
        )
        .filter(F.col("kind") == 1)
    )
    last = F.coalesce("p_last", "s_last")
    return both.filter(last.isNotNull()).select(
        "symbol", "as_of", last.alias("last"),
        F.greatest("p_hi", "s_hi").alias("high_w"), F.least("p_lo", "s_lo").alias("low_w"),
    )


def last_before(values: DataFrame, probes: DataFrame, value_col: str, days: int = 365) -> DataFrame:
    """As-of lookup: each probe row gets ``prior``, the latest value dated strictly before its ``d``.

    ``values`` holds ``symbol, d, value_col`` with ``value_col`` a struct whose
    first field is its date, so the greatest struct is the latest value.
    ``probes`` holds ``symbol, d`` and any other columns, all kept.  Rows are
    windowed per symbol and ``days``-long block, so a symbol with very many
    probes spreads over many window partitions; a probe whose block holds no
    earlier value takes the latest value of the symbol's earlier blocks, from
    a table with one row per symbol-block.  ``prior`` is NULL when nothing
    precedes the probe.
    """
    value_type = values.schema[value_col].dataType
    extra = [c for c in probes.columns if c not in ("symbol", "d")]
    value_rows = values.select(
        "symbol", "d", F.lit(1).alias("kind"), F.col(value_col).alias("_v"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in extra],
    )
    probe_rows = probes.select("symbol", "d", F.lit(0).alias("kind"), F.lit(None).cast(value_type).alias("_v"), *extra)
    both = value_rows.unionByName(probe_rows).withColumn("blk", F.floor(F.unix_date("d") / F.lit(days)))
    # Probes sort before values of the same day, so a same-day value is not "before".
    seen = Window.partitionBy("symbol", "blk").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        both.groupBy("symbol", "blk")
        .agg(F.max("_v").alias("block_last"))
        .select("symbol", "blk", F.max("block_last").over(earlier).alias("carry_in"))
    )
    in_block = both.withColumn("in_block", F.last("_v", ignorenulls=True).over(seen)).filter(F.col("kind") == 0)
    return in_block.join(carry, ["symbol", "blk"], "left").select(
        "symbol", "d", *extra, F.coalesce("in_block", "carry_in").alias("prior")
    )
