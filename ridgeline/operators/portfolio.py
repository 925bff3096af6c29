"""Momentum scores, trailing-year volatility and equal-weight portfolios.

Windows "over the last year before a date D" are evaluated for a small table
of dates (monthly rebalances or snapshot dates).  Each daily return is sent to
the few dates whose window holds both of its bars by an equi-join on the
calendar month, then grouped by (symbol, D): the work is one pass over the
returns times the number of dates per year, with no per-row frames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.columns import gap, in_price_band, log_return, ratio
from ridgeline.operators.screens import top_by_score

TRADING_DAYS = 252
LOOKBACK_BARS = 250
WINDOW_DAYS = 365
PORTFOLIO_SIZE = 30
SCORE_DECIMALS = 6


def rebalance_dates(bars: DataFrame) -> DataFrame:
    """The first trading day of each calendar month, trading days being the distinct bar dates."""
    return bars.groupBy(F.trunc("trade_date", "month").alias("month")).agg(F.min("trade_date").alias("as_of")).select("as_of")


def returns_with_previous(bars: DataFrame) -> DataFrame:
    """Every bar with its previous bar's date and its log return (NULL on the first bar or a NULL close)."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return bars.select(
        "symbol",
        "trade_date",
        F.lag("trade_date").over(w).alias("prev_date"),
        log_return(F.col("close"), F.lag("close").over(w)).alias("log_ret"),
    )


def window_volatility(bars: DataFrame, dates: DataFrame, days: int = WINDOW_DAYS, periods: int = TRADING_DAYS) -> DataFrame:
    """Annualized volatility of each symbol's daily log returns inside (D - days, D], per date D.

    A return counts for D when both of its bars lie in the window, so the
    window's first bar contributes no return.  Returns ``symbol, as_of,
    volatility, n_returns`` for every (symbol, D) with at least one bar pair
    in the window; volatility is NULL with fewer than two returns.
    """
    rets = returns_with_previous(bars).filter(F.col("prev_date").isNotNull())
    last_d = F.date_add("prev_date", days - 1)
    months = F.sequence(F.trunc("trade_date", "month"), F.trunc(last_d, "month"), F.expr("interval 1 month"))
    spread = rets.select("symbol", "trade_date", "prev_date", "log_ret", F.explode(months).alias("month"))
    keyed = dates.select("as_of", F.trunc("as_of", "month").alias("month"))
    hits = spread.join(keyed, "month").filter((F.col("as_of") >= F.col("trade_date")) & (F.col("as_of") <= last_d))
    return hits.groupBy("symbol", "as_of").agg(
        (F.stddev_samp("log_ret") * F.lit(math.sqrt(periods))).alias("volatility"),
        F.count("log_ret").alias("n_returns"),
    )


def volatility_on_bar_dates(bars: DataFrame, dates: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Volatility for every symbol with a bar on D, per date D (n_returns 0 and NULL volatility when none)."""
    on_date = bars.join(dates.select(F.col("as_of").alias("trade_date")), "trade_date", "left_semi").select(
        "symbol", F.col("trade_date").alias("as_of")
    )
    vol = window_volatility(bars, dates, days)
    return on_date.join(vol, ["symbol", "as_of"], "left").select(
        "as_of", "symbol", "volatility", F.coalesce("n_returns", F.lit(0)).cast("bigint").alias("n_returns")
    )


def trailing_returns_on(bars: DataFrame, dates: DataFrame, lookback: int = LOOKBACK_BARS) -> DataFrame:
    """close / close ``lookback`` bars earlier - 1 for bars dated on one of ``dates``; unrounded."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    earlier = F.lag("close", lookback).over(w)
    with_ret = bars.select("symbol", "trade_date", ratio(F.col("close"), earlier).alias("r"))
    picked = with_ret.join(dates.select(F.col("as_of").alias("trade_date")), "trade_date", "left_semi")
    return picked.select("symbol", F.col("trade_date").alias("as_of"), (F.col("r") - 1.0).alias("ret"))


def monthly_scores(bars: DataFrame, adjust_for_volatility: bool, dates: DataFrame) -> DataFrame:
    """``as_of, symbol, score`` of every bar on ``dates``: the 250-bar return, or that return over volatility."""
    rets = trailing_returns_on(bars, dates)
    if not adjust_for_volatility:
        return rets.select("as_of", "symbol", F.round("ret", SCORE_DECIMALS).alias("score"))
    vol = window_volatility(bars, dates)
    return rets.join(vol, ["symbol", "as_of"], "left").select(
        "as_of", "symbol", F.round(ratio(F.col("ret"), F.col("volatility")), SCORE_DECIMALS).alias("score")
    )


def scores_by_lookback(bars: DataFrame, dates: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """``rule, lookback, as_of, symbol, score``: :func:`monthly_scores` of both rules for several lookbacks in one pass.

    Rule ``naive`` is the trailing return, ``adjusted`` that return over volatility.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    earned = [F.struct(F.lit(n).alias("lookback"), (ratio(F.col("close"), F.lag("close", n).over(w)) - 1.0).alias("ret")) for n in lookbacks]
    rets = bars.select("symbol", F.col("trade_date").alias("as_of"), F.array(*earned).alias("earned")).join(dates, "as_of", "left_semi")
    both = rets.join(window_volatility(bars, dates), ["symbol", "as_of"], "left").select("as_of", "symbol", "volatility", F.inline("earned"))
    scores = {"naive": F.col("ret"), "adjusted": ratio(F.col("ret"), F.col("volatility"))}
    by_rule = [F.struct(F.lit(rule).alias("rule"), F.round(score, SCORE_DECIMALS).alias("score")) for rule, score in scores.items()]
    return both.select("lookback", "as_of", "symbol", F.inline(F.array(*by_rule))).select("rule", "lookback", "as_of", "symbol", "score")


def monthly_portfolio(
    bars: DataFrame, adjust_for_volatility: bool, k: int = PORTFOLIO_SIZE, dates: DataFrame | None = None
) -> DataFrame:
    """Equal-weight monthly portfolio: the ``k`` best scores of :func:`monthly_scores`.

    Returns ``as_of, symbol, score, weight`` for every picked symbol, on all
    rebalance dates or those of ``dates`` alone.
    """
    dates = rebalance_dates(bars) if dates is None else dates
    picks = top_by_score(monthly_scores(bars, adjust_for_volatility, dates), k)
    n = F.count("*").over(Window.partitionBy("as_of"))
    return picks.select("as_of", "symbol", "score", (F.lit(1.0) / n).alias("weight"))


def index_dates(dates: DataFrame, col: str = "as_of") -> DataFrame:
    """Dates numbered 1, 2, ... in order (a calendar-sized table)."""
    return dates.select(col).distinct().withColumn("k", F.row_number().over(Window.orderBy(col)))


def rebalance_trades(weights: DataFrame, dates: DataFrame) -> DataFrame:
    """Change in target weight for every symbol between consecutive portfolios.

    The previous portfolio of a date is the one of the previous rebalance
    date (empty for the first); dates without picks count as empty portfolios.
    """
    idx = index_dates(dates)
    now = weights.join(idx, "as_of").select("symbol", "k", F.col("weight").alias("new_weight"))
    before = weights.join(idx, "as_of").select("symbol", (F.col("k") + 1).alias("k"), F.col("weight").alias("old_weight"))
    both = now.join(before, ["symbol", "k"], "full_outer").join(idx, "k")
    old_w = F.coalesce("old_weight", F.lit(0.0))
    new_w = F.coalesce("new_weight", F.lit(0.0))
    return both.select("as_of", "symbol", old_w.alias("old_weight"), new_w.alias("new_weight"), (new_w - old_w).alias("change"))


def turnover(trades: DataFrame, dates: DataFrame) -> DataFrame:
    """One-way turnover and name counts per rebalance date; dates without trades have turnover 0."""
    per_date = trades.groupBy("as_of").agg(
        (F.sum(F.abs("change")) / 2.0).alias("turnover"),
        F.count_if((F.col("old_weight") == 0) & (F.col("new_weight") > 0)).alias("names_in"),
        F.count_if((F.col("old_weight") > 0) & (F.col("new_weight") == 0)).alias("names_out"),
        F.count_if(F.col("new_weight") > 0).alias("names_held"),
    )
    return dates.select("as_of").distinct().join(per_date, "as_of", "left").select(
        "as_of",
        F.coalesce("turnover", F.lit(0.0)).alias("turnover"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("names_in", "names_out", "names_held")],
    )


def portfolio_overlap(naive: DataFrame, adjusted: DataFrame, dates: DataFrame) -> DataFrame:
    """Per rebalance date: picks of each portfolio, picks in both, and their Jaccard index."""
    a = naive.select("as_of", "symbol", F.lit(1).alias("in_naive"))
    b = adjusted.select("as_of", "symbol", F.lit(1).alias("in_adj"))
    both = a.join(b, ["as_of", "symbol"], "full_outer").groupBy("as_of").agg(
        F.count("in_naive").alias("n_naive"),
        F.count("in_adj").alias("n_adjusted"),
        F.count_if(F.col("in_naive").isNotNull() & F.col("in_adj").isNotNull()).alias("n_both"),
    )
    out = dates.select("as_of").distinct().join(both, "as_of", "left").select(
        "as_of", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_naive", "n_adjusted", "n_both")]
    )
    den = F.col("n_naive") + F.col("n_adjusted") - F.col("n_both")
    return out.withColumn("jaccard", F.when(den != 0, F.col("n_both").cast("double") / den.cast("double")))


# ----------------------------------------------------------------------------
# The fixed-size weekly list, one date at a time.
# ----------------------------------------------------------------------------

FIXED_SIZE = 10


def fixed_size_step(quotes: DataFrame, held: DataFrame, run_date, size: int = FIXED_SIZE, pct: float = 5) -> DataFrame:
    """One date of the fixed-size list.

    ``quotes`` has one row per accepted symbol of the date (company, symbol,
    ltp, yearlyhigh; NULL prices when unquoted) and ``held`` the symbols bought
    on the latest earlier date.  A holding is kept when it is among the ``size``
    smallest eligible gaps and within ``pct`` percent of its high (strict);
    other holdings are sold at today's price.  Eligible symbols not held are
    then bought by smallest gap until ``size`` buys exist.  Both top-k steps are
    distributed ``orderBy().limit()`` plans, and kept holdings sort ahead of
    new candidates, so no row count is brought to the driver.
    """
    day = F.lit(run_date).cast("date")
    g = gap()
    eligible = quotes.filter(in_price_band("ltp") & F.col("yearlyhigh").isNotNull() & (g >= 0)).withColumn("gap", g)
    top = eligible.orderBy("gap", "symbol").limit(size).select("symbol", F.lit(True).alias("in_top"))
    h = held.select("symbol").distinct()
    hq = h.join(quotes, "symbol", "left").join(top, "symbol", "left").withColumn("gap", g)
    keep = F.coalesce(F.col("in_top"), F.lit(False)) & F.coalesce(F.col("gap") * 100 < F.lit(pct) * F.col("yearlyhigh"), F.lit(False))
    kept = hq.filter(keep).select("company", "symbol", "ltp", "gap", F.lit(0).alias("prio"))
    sold = hq.filter(~keep).select("company", "symbol", "ltp", F.lit("sell").alias("buyorsell"))
    candidates = eligible.join(h, "symbol", "left_anti").select("company", "symbol", "ltp", "gap", F.lit(1).alias("prio"))
    buys = kept.unionByName(candidates).orderBy("prio", "gap", "symbol").limit(size).select(
        "company", "symbol", "ltp", F.lit("buy").alias("buyorsell")
    )
    return buys.unionByName(sold).withColumn("updatedat", day)
