"""Momentum jobs: exchange-snapshot screens, bar features, monthly portfolios and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.functions.columns import as_date, naive_momentum, ratio
from ridgeline.operators import bars as bar_ops
from ridgeline.operators import portfolio as pf
from ridgeline.operators import screens
from ridgeline.plans.common import Inputs
from ridgeline.plans.loading import CLEAN_BARS_SQL, EXCHANGE_QUOTES_SQL
from ridgeline.session import new_run_dir
from ridgeline.sources.store import read_partitions, replace_partitions

NAIVE_LIST = 20
VOL_LIST = 30
DECIMALS = pf.SCORE_DECIMALS


def _on_date(quotes: DataFrame, as_of) -> DataFrame:
    """Quotes of ``as_of``, or of the latest snapshot date when ``as_of`` is None."""
    if as_of is not None:
        return quotes.filter(F.col("quote_date") == F.lit(as_date(as_of)))
    latest = quotes.agg(F.max("quote_date").alias("quote_date"))
    return quotes.join(latest, "quote_date", "left_semi")


def _latest_quote_date(inp: Inputs) -> DataFrame:
    return inp.raw("exchange_quotes").agg(F.max("quote_date").alias("quote_date"))


def _naive_scores(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        F.col("quote_date").alias("as_of"),
        "symbol",
        "industry",
        naive_momentum("day_high", "yearlylow").alias("momentum"),
    ).withColumn("score", F.round("momentum", DECIMALS))


# ----------------------------------------------------------------------------
# Screens on exchange snapshots
# ----------------------------------------------------------------------------


def naive_momentum_screen(spark: SparkSession, root: str, as_of=None, k: int = NAIVE_LIST) -> DataFrame:
    """The ``k`` best naive-momentum scores (day high over 52-week low) on one snapshot date."""
    inp = Inputs(spark, root)
    quotes = inp.exchange_quotes
    quotes = quotes.join(_latest_quote_date(inp), "quote_date", "left_semi") if as_of is None else _on_date(quotes, as_of)
    return screens.top_by_score(_naive_scores(quotes), k).select("symbol", "as_of", "score", "position")


def naive_momentum_history(spark: SparkSession, root: str, k: int = NAIVE_LIST) -> DataFrame:
    """The naive-momentum top ``k`` at every exchange snapshot date."""
    inp = Inputs(spark, root)
    return screens.top_by_score(_naive_scores(inp.exchange_quotes), k).select("as_of", "symbol", "score", "position")


def industry_momentum_leaders(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` strongest stocks by naive momentum per industry and snapshot date."""
    inp = Inputs(spark, root)
    top = screens.top_by_score(_naive_scores(inp.exchange_quotes), k, group_cols=("industry",))
    return top.select("as_of", "industry", "symbol", "score", "position")


def near_high_screen_history(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The near-high top ``n`` for every snapshot date, each date on its own quotes."""
    inp = Inputs(spark, root)
    quotes = inp.exchange_quotes.withColumnRenamed("quote_date", "updatedat")
    listed = screens.listed_per_date(screens.rankings(quotes), n)
    return listed.select(F.col("updatedat").alias("as_of"), "symbol", "company", "ltp", "yearlyhigh", "diff_rank")


def industry_near_high_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per industry and snapshot date, the share of quoted stocks within 5% of their high."""
    inp = Inputs(spark, root)
    return screens.near_high_breadth(inp.exchange_quotes, ["quote_date", "industry"])


def _vol_adjusted(inp: Inputs, quotes: DataFrame, k: int) -> DataFrame:
    dates = quotes.select(F.col("quote_date").alias("as_of")).distinct()
    vol = pf.window_volatility(inp.bars, dates)
    scored = _naive_scores(quotes).join(vol, ["symbol", "as_of"], "left").select(
        "as_of", "symbol", "momentum", "volatility", F.round(ratio(F.col("momentum"), F.col("volatility")), DECIMALS).alias("score")
    )
    return screens.top_by_score(scored, k)


def vol_adjusted_screen(spark: SparkSession, root: str, as_of=None, k: int = VOL_LIST) -> DataFrame:
    """Top ``k`` by naive momentum over the annualized volatility of the last year's log returns, one date."""
    inp = Inputs(spark, root)
    quotes = inp.exchange_quotes
    quotes = quotes.join(_latest_quote_date(inp), "quote_date", "left_semi") if as_of is None else _on_date(quotes, as_of)
    return _vol_adjusted(inp, quotes, k).select("symbol", "as_of", "momentum", "volatility", "score", "position")


def vol_adjusted_screen_history(spark: SparkSession, root: str, k: int = VOL_LIST) -> DataFrame:
    """The volatility-adjusted top ``k`` at every snapshot date, using no bar after the date."""
    inp = Inputs(spark, root)
    return _vol_adjusted(inp, inp.exchange_quotes, k).select("as_of", "symbol", "momentum", "volatility", "score", "position")


# ----------------------------------------------------------------------------
# Per-bar features
# ----------------------------------------------------------------------------


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log return of every clean bar against the symbol's previous bar."""
    return bar_ops.log_returns(Inputs(spark, root).bars)


def trailing_return_history(spark: SparkSession, root: str, lookback: int = pf.LOOKBACK_BARS) -> DataFrame:
    """The ``lookback``-bar trailing return at every clean bar."""
    return bar_ops.trailing_return(Inputs(spark, root).bars, lookback)


def rolling_52week_range(spark: SparkSession, root: str) -> DataFrame:
    """52-week high and low and the distance below the high for every clean bar."""
    return bar_ops.rolling_52week_range(Inputs(spark, root).bars)


# ----------------------------------------------------------------------------
# Monthly portfolios
# ----------------------------------------------------------------------------


def annualized_volatility_history(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-year annualized volatility of every symbol at every monthly rebalance date."""
    bars = Inputs(spark, root).bars
    return pf.volatility_on_bar_dates(bars, pf.rebalance_dates(bars))


def volatility_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of volatility across the universe per rebalance date."""
    vol = annualized_volatility_history(spark, root).filter(F.col("volatility").isNotNull())
    pct = F.percentile_approx("volatility", [0.1, 0.5, 0.9], accuracy)
    agg = vol.groupBy("as_of").agg(F.count("*").cast("bigint").alias("n"), pct.alias("p"))
    return agg.select("as_of", "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90"))


def _store_portfolios(bars: DataFrame, adjusted: bool, store: str) -> DataFrame:
    replace_partitions(pf.monthly_portfolio(bars, adjusted), f"{store}/portfolio", ["as_of"], pf.rebalance_dates(bars))
    return read_partitions(bars.sparkSession, f"{store}/portfolio", schemas.WEIGHTS, ["as_of"])


def monthly_portfolio_naive(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each month's first trading day, the 30 best 250-bar returns in equal weight; one partition per date."""
    store = store or new_run_dir(spark, "monthly_portfolio_naive")
    return _store_portfolios(Inputs(spark, root).bars, False, store)


def monthly_portfolio_vol_adjusted(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each month's first trading day, the 30 best 250-bar returns over volatility in equal weight."""
    store = store or new_run_dir(spark, "monthly_portfolio_vol_adjusted")
    return _store_portfolios(Inputs(spark, root).bars, True, store)


def rebalance_trades(spark: SparkSession, root: str, adjusted: bool = True) -> DataFrame:
    """Change in target weight per symbol between consecutive monthly portfolios."""
    bars = Inputs(spark, root).bars
    return pf.rebalance_trades(pf.monthly_portfolio(bars, adjusted), pf.rebalance_dates(bars))


def portfolio_turnover(spark: SparkSession, root: str, adjusted: bool = True) -> DataFrame:
    """One-way turnover and name counts of the monthly portfolio at each rebalance."""
    bars = Inputs(spark, root).bars
    dates = pf.rebalance_dates(bars)
    return pf.turnover(pf.rebalance_trades(pf.monthly_portfolio(bars, adjusted), dates), dates)


def momentum_portfolio_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far the naive and volatility-adjusted portfolios agree at each rebalance date."""
    bars = Inputs(spark, root).bars
    return pf.portfolio_overlap(pf.monthly_portfolio(bars, False), pf.monthly_portfolio(bars, True), pf.rebalance_dates(bars))


def monthly_run_for_date(spark: SparkSession, root: str, as_of=None, adjusted: bool = True, store: str | None = None) -> DataFrame:
    """The monthly entry point: one rebalance date's portfolio and its trades against the previous one.

    Only bars up to ``as_of`` are read, so running on the day and rerunning
    later give the same rows.  ``as_of`` defaults to the latest rebalance date.
    The portfolio and the trades of ``as_of`` are written to their date
    partitions, replacing earlier writes.
    """
    inp = Inputs(spark, root)
    bars = inp.bars
    as_of = pf.rebalance_dates(bars).agg(F.max("as_of")).first()[0] if as_of is None else as_date(as_of)
    day = F.lit(as_of).cast("date")
    known = bars.filter(F.col("trade_date") <= day)
    dates = pf.rebalance_dates(known)
    last_two = dates.filter(F.col("as_of") <= day).orderBy(F.desc("as_of")).limit(2)
    weights = pf.monthly_portfolio(known, adjusted, dates=last_two)
    trades = pf.rebalance_trades(weights, last_two).filter(F.col("as_of") == day)
    store = store or new_run_dir(spark, "monthly_run_for_date")
    today = spark.range(1).select(day.alias("as_of"))
    replace_partitions(weights.filter(F.col("as_of") == day), f"{store}/portfolio", ["as_of"], today)
    replace_partitions(trades, f"{store}/trades", ["as_of"], today)
    return read_partitions(spark, f"{store}/trades", trades.schema, ["as_of"]).filter(F.col("as_of") == day).select(
        "as_of", "symbol", "old_weight", "new_weight", "change"
    )


# ----------------------------------------------------------------------------
# Reconciliations
# ----------------------------------------------------------------------------


def reconcile_exchange_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Exchange snapshots against values derived from clean bars on the same day."""
    inp = Inputs(spark, root)
    ranges = bar_ops.rolling_extremes(inp.bars.withColumn("day_high", F.col("high")), carry=("close", "day_high"))
    quotes = inp.raw("exchange_quotes").distinct()
    joined = quotes.join(
        ranges.select(
            "symbol",
            F.col("trade_date").alias("quote_date"),
            F.col("close").alias("bar_close"),
            F.col("day_high").alias("bar_high"),
            F.col("high_52w").alias("bar_yearlyhigh"),
            F.col("low_52w").alias("bar_yearlylow"),
        ),
        ["symbol", "quote_date"],
    )
    pairs = [("ltp", "bar_close"), ("day_high", "bar_high"), ("yearlyhigh", "bar_yearlyhigh"), ("yearlylow", "bar_yearlylow")]
    match = None
    for a, b in pairs:
        cond = F.coalesce(F.col(a) == F.col(b), F.lit(False))
        match = cond if match is None else match & cond
    return joined.select(
        "symbol", "quote_date", "ltp", "bar_close", "day_high", "bar_high", "yearlyhigh", "bar_yearlyhigh", "yearlylow", "bar_yearlylow",
        match.alias("matches"),
    )


def reconcile_page_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Prices scraped from quote pages against the latest clean bar before the fetch date.

    The as-of lookup (:func:`ridgeline.operators.bars.last_before`) gives
    each page the last bar that precedes its fetch date.
    """
    from ridgeline.functions.columns import utc_date

    inp = Inputs(spark, root)
    ranges = bar_ops.rolling_extremes(inp.bars, carry=("close",))
    bar_rows = ranges.select(
        "symbol",
        F.col("trade_date").alias("d"),
        F.struct(F.col("trade_date").alias("bar_date"), F.col("close").alias("bar_close"), F.col("high_52w").alias("bar_yearlyhigh")).alias("bar"),
    )
    pages = inp.page_quotes.filter(~F.col("error"))
    page_rows = pages.select("symbol", utc_date("fetched_at").alias("d"), "page_id", "ltp", "yearlyhigh")
    found = bar_ops.last_before(bar_rows, page_rows, "bar").filter(F.col("prior").isNotNull())
    return found.select(
        "page_id",
        "symbol",
        "ltp",
        F.col("prior.bar_date").alias("bar_date"),
        F.col("prior.bar_close").alias("bar_close"),
        (F.col("ltp") - F.col("prior.bar_close")).cast("decimal(19,2)").alias("ltp_diff"),
        "yearlyhigh",
        F.col("prior.bar_yearlyhigh").alias("bar_yearlyhigh"),
        (F.col("yearlyhigh") - F.col("prior.bar_yearlyhigh")).cast("decimal(19,2)").alias("high_diff"),
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, registered under their names.
# ----------------------------------------------------------------------------


_NAIVE_SCORES_SQL = f"""
SELECT quote_date AS as_of, symbol, industry,
       CASE WHEN yearlylow <> 0 THEN (day_high - yearlylow)::DOUBLE / yearlylow::DOUBLE END AS momentum
FROM ({EXCHANGE_QUOTES_SQL})
"""

NAIVE_MOMENTUM_HISTORY_SQL = f"""
WITH s AS (SELECT as_of, symbol, round(momentum, 6) AS score FROM ({_NAIVE_SCORES_SQL}) WHERE momentum IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, symbol) AS position FROM s)
SELECT as_of, symbol, score, position::BIGINT AS position FROM r WHERE position <= 20
"""

INDUSTRY_MOMENTUM_LEADERS_SQL = f"""
WITH s AS (SELECT as_of, industry, symbol, round(momentum, 6) AS score FROM ({_NAIVE_SCORES_SQL}) WHERE momentum IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY as_of, industry ORDER BY score DESC, symbol) AS position FROM s)
SELECT as_of, industry, symbol, score, position::BIGINT AS position FROM r WHERE position <= 3
"""

NEAR_HIGH_SCREEN_HISTORY_SQL = f"""
WITH q AS (SELECT * FROM ({EXCHANGE_QUOTES_SQL})
           WHERE ltp IS NOT NULL AND yearlyhigh IS NOT NULL AND ltp > 20 AND ltp < 50000 AND yearlyhigh - ltp > 0),
r AS (SELECT *, rank() OVER (PARTITION BY quote_date ORDER BY yearlyhigh - ltp) AS diff_rank FROM q),
n AS (SELECT *, row_number() OVER (PARTITION BY quote_date ORDER BY diff_rank, symbol) AS pos
      FROM r WHERE (yearlyhigh - ltp) * 100 <= 5 * ltp)
SELECT quote_date AS as_of, symbol, company, ltp, yearlyhigh, diff_rank::BIGINT AS diff_rank FROM n WHERE pos <= 20
"""

INDUSTRY_NEAR_HIGH_BREADTH_SQL = f"""
WITH q AS (SELECT * FROM ({EXCHANGE_QUOTES_SQL})),
a AS (
  SELECT quote_date, industry,
    count(*) FILTER (WHERE ltp IS NOT NULL AND yearlyhigh IS NOT NULL) AS n_quoted,
    count(*) FILTER (WHERE ltp IS NOT NULL AND yearlyhigh IS NOT NULL AND ltp > 20 AND ltp < 50000
                     AND yearlyhigh - ltp > 0 AND (yearlyhigh - ltp) * 100 <= 5 * ltp) AS n_near
  FROM q GROUP BY quote_date, industry
)
SELECT quote_date, industry, n_quoted::BIGINT AS n_quoted, n_near::BIGINT AS n_near,
       n_near::DOUBLE / n_quoted::DOUBLE AS share
FROM a WHERE n_quoted > 0
"""

LOG_RETURNS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
l AS (SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b)
SELECT symbol, trade_date, CASE WHEN prev > 0 AND close > 0 THEN ln(close::DOUBLE / prev::DOUBLE) END AS log_ret FROM l
"""

TRAILING_RETURN_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
l AS (SELECT symbol, trade_date, close, lag(close, 250) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b)
SELECT symbol, trade_date, CASE WHEN prev <> 0 THEN close::DOUBLE / prev::DOUBLE - 1 END AS ret_250 FROM l
"""

ROLLING_52WEEK_RANGE_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
w AS (
  SELECT symbol, trade_date, close,
    max(high) OVER (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS high_52w,
    min(low) OVER (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS low_52w
  FROM b
)
SELECT symbol, trade_date, high_52w, low_52w,
       CASE WHEN high_52w <> 0 THEN ((high_52w - close) * 100)::DOUBLE / high_52w::DOUBLE END AS pct_below_high
FROM w
"""

REBALANCE_DATES_SQL = f"""
SELECT min(trade_date) AS as_of FROM ({CLEAN_BARS_SQL}) GROUP BY date_trunc('month', trade_date)
"""

_WINDOW_RETURNS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
l AS (SELECT symbol, trade_date, lag(trade_date) OVER w AS prev_date,
             CASE WHEN lag(close) OVER w > 0 AND close > 0 THEN ln(close::DOUBLE / (lag(close) OVER w)::DOUBLE) END AS log_ret
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT * FROM l WHERE prev_date IS NOT NULL
"""

ANNUALIZED_VOLATILITY_HISTORY_SQL = f"""
WITH d AS ({REBALANCE_DATES_SQL}),
b AS ({CLEAN_BARS_SQL}),
on_date AS (SELECT b.symbol, d.as_of FROM b JOIN d ON b.trade_date = d.as_of),
r AS ({_WINDOW_RETURNS_SQL}),
v AS (
  SELECT o.as_of, o.symbol, stddev_samp(r.log_ret) * sqrt(252) AS volatility, count(r.log_ret) AS n_returns
  FROM on_date o LEFT JOIN r ON r.symbol = o.symbol AND r.trade_date <= o.as_of AND r.prev_date > o.as_of - INTERVAL 365 DAYS
  GROUP BY o.as_of, o.symbol
)
SELECT as_of, symbol, volatility, n_returns::BIGINT AS n_returns FROM v
"""

MONTHLY_PORTFOLIO_NAIVE_SQL = f"""
WITH d AS ({REBALANCE_DATES_SQL}),
b AS ({CLEAN_BARS_SQL}),
l AS (SELECT symbol, trade_date, close, lag(close, 250) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b),
s AS (SELECT trade_date AS as_of, symbol, round(close::DOUBLE / prev::DOUBLE - 1, 6) AS score
      FROM l JOIN d ON l.trade_date = d.as_of WHERE prev <> 0),
p AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, symbol) AS pos FROM s WHERE score IS NOT NULL),
k AS (SELECT * FROM p WHERE pos <= 30)
SELECT as_of, symbol, score, 1.0 / count(*) OVER (PARTITION BY as_of) AS weight FROM k
"""

MONTHLY_PORTFOLIO_VOL_ADJUSTED_SQL = f"""
WITH d AS ({REBALANCE_DATES_SQL}),
b AS ({CLEAN_BARS_SQL}),
l AS (SELECT symbol, trade_date, close, lag(close, 250) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM b),
ret AS (SELECT trade_date AS as_of, symbol, close::DOUBLE / prev::DOUBLE - 1 AS ret
        FROM l JOIN d ON l.trade_date = d.as_of WHERE prev <> 0),
r AS ({_WINDOW_RETURNS_SQL}),
v AS (
  SELECT t.as_of, t.symbol, stddev_samp(r.log_ret) * sqrt(252) AS volatility
  FROM ret t JOIN r ON r.symbol = t.symbol AND r.trade_date <= t.as_of AND r.prev_date > t.as_of - INTERVAL 365 DAYS
  GROUP BY t.as_of, t.symbol
),
s AS (SELECT t.as_of, t.symbol, round(t.ret / v.volatility, 6) AS score
      FROM ret t JOIN v USING (as_of, symbol) WHERE v.volatility <> 0),
p AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, symbol) AS pos FROM s WHERE score IS NOT NULL),
k AS (SELECT * FROM p WHERE pos <= 30)
SELECT as_of, symbol, score, 1.0 / count(*) OVER (PARTITION BY as_of) AS weight FROM k
"""

VOL_ADJUSTED_SCREEN_HISTORY_SQL = f"""
WITH q AS ({_NAIVE_SCORES_SQL}),
r AS ({_WINDOW_RETURNS_SQL}),
v AS (
  SELECT q.as_of, q.symbol, stddev_samp(r.log_ret) * sqrt(252) AS volatility
  FROM q JOIN r ON r.symbol = q.symbol AND r.trade_date <= q.as_of AND r.prev_date > q.as_of - INTERVAL 365 DAYS
  GROUP BY q.as_of, q.symbol
),
s AS (SELECT q.as_of, q.symbol, q.momentum, v.volatility, round(q.momentum / v.volatility, 6) AS score
      FROM q JOIN v USING (as_of, symbol) WHERE v.volatility <> 0 AND q.momentum IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, symbol) AS position FROM s WHERE score IS NOT NULL)
SELECT as_of, symbol, momentum, volatility, score, position::BIGINT AS position FROM p WHERE position <= 30
"""

NAIVE_MOMENTUM_SCREEN_SQL = f"""
SELECT symbol, as_of, score, position FROM ({NAIVE_MOMENTUM_HISTORY_SQL})
WHERE as_of = (SELECT max(quote_date) FROM exchange_quotes)
"""

VOL_ADJUSTED_SCREEN_SQL = f"""
SELECT symbol, as_of, momentum, volatility, score, position FROM ({VOL_ADJUSTED_SCREEN_HISTORY_SQL})
WHERE as_of = (SELECT max(quote_date) FROM exchange_quotes)
"""

_REBALANCE_INDEX_SQL = f"""
SELECT as_of, row_number() OVER (ORDER BY as_of) AS k FROM ({REBALANCE_DATES_SQL})
"""

REBALANCE_TRADES_SQL = f"""
WITH p AS ({MONTHLY_PORTFOLIO_VOL_ADJUSTED_SQL}),
d AS ({_REBALANCE_INDEX_SQL}),
now AS (SELECT p.symbol, d.k, p.weight FROM p JOIN d USING (as_of)),
prev AS (SELECT p.symbol, d.k + 1 AS k, p.weight FROM p JOIN d USING (as_of)),
j AS (SELECT coalesce(now.symbol, prev.symbol) AS symbol, coalesce(now.k, prev.k) AS k,
             coalesce(prev.weight, 0) AS old_weight, coalesce(now.weight, 0) AS new_weight
      FROM now FULL OUTER JOIN prev ON now.symbol = prev.symbol AND now.k = prev.k)
SELECT d.as_of, j.symbol, j.old_weight, j.new_weight, j.new_weight - j.old_weight AS change
FROM j JOIN d USING (k)
"""

PORTFOLIO_TURNOVER_SQL = f"""
WITH t AS ({REBALANCE_TRADES_SQL}),
d AS ({REBALANCE_DATES_SQL}),
a AS (SELECT as_of, sum(abs(change)) / 2 AS turnover,
             count(*) FILTER (WHERE old_weight = 0 AND new_weight > 0) AS names_in,
             count(*) FILTER (WHERE old_weight > 0 AND new_weight = 0) AS names_out,
             count(*) FILTER (WHERE new_weight > 0) AS names_held
      FROM t GROUP BY as_of)
SELECT d.as_of, coalesce(a.turnover, 0.0) AS turnover, coalesce(a.names_in, 0)::BIGINT AS names_in,
       coalesce(a.names_out, 0)::BIGINT AS names_out, coalesce(a.names_held, 0)::BIGINT AS names_held
FROM d LEFT JOIN a USING (as_of)
"""

MOMENTUM_PORTFOLIO_OVERLAP_SQL = f"""
WITH n AS ({MONTHLY_PORTFOLIO_NAIVE_SQL}),
v AS ({MONTHLY_PORTFOLIO_VOL_ADJUSTED_SQL}),
d AS ({REBALANCE_DATES_SQL}),
c AS (
  SELECT d.as_of,
    (SELECT count(*) FROM n WHERE n.as_of = d.as_of) AS n_naive,
    (SELECT count(*) FROM v WHERE v.as_of = d.as_of) AS n_adjusted,
    (SELECT count(*) FROM n JOIN v USING (as_of, symbol) WHERE n.as_of = d.as_of) AS n_both
  FROM d
)
SELECT as_of, n_naive::BIGINT AS n_naive, n_adjusted::BIGINT AS n_adjusted, n_both::BIGINT AS n_both,
       CASE WHEN n_naive + n_adjusted - n_both <> 0 THEN n_both::DOUBLE / (n_naive + n_adjusted - n_both) END AS jaccard
FROM c
"""

MONTHLY_RUN_FOR_DATE_SQL = f"""
SELECT * FROM ({REBALANCE_TRADES_SQL}) WHERE as_of = (SELECT max(as_of) FROM ({REBALANCE_DATES_SQL}))
"""

RECONCILE_EXCHANGE_QUOTES_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
w AS (
  SELECT symbol, trade_date, close, high,
    max(high) OVER (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS yh,
    min(low) OVER (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS yl
  FROM b
),
q AS (SELECT DISTINCT * FROM exchange_quotes)
SELECT q.symbol, q.quote_date, q.ltp, w.close AS bar_close, q.day_high, w.high AS bar_high,
       q.yearlyhigh, w.yh AS bar_yearlyhigh, q.yearlylow, w.yl AS bar_yearlylow,
       coalesce(q.ltp = w.close AND q.day_high = w.high AND q.yearlyhigh = w.yh AND q.yearlylow = w.yl, false) AS matches
FROM q JOIN w ON q.symbol = w.symbol AND q.quote_date = w.trade_date
"""
