"""Quote tables: weekly page quotes, validated exchange snapshots and quotes derived from bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.columns import QUOTE_PAGES, quote_url, saturdays, utc_date
from ridgeline.operators.bars import extremes_at
from ridgeline.operators.feed import latest_quotes

DEFAULT_RUN_DATE = dt.date(2024, 12, 28)
SATURDAY = 7  # dayofweek() numbering: Sunday is 1


def page_quote_per_day(page_quotes: DataFrame) -> DataFrame:
    """Per (symbol, UTC fetch date), the readable page fetched last; ties go to the greater page_id."""
    best = F.max(F.struct("fetched_at", "page_id", "ltp", "yearlyhigh")).alias("b")
    return (
        page_quotes.filter(~F.col("error"))
        .withColumn("updatedat", utc_date("fetched_at"))
        .groupBy("symbol", "updatedat")
        .agg(best)
        .select("symbol", "updatedat", "b.ltp", "b.yearlyhigh", F.col("b.page_id").alias("page_id"))
    )


def scrape_dates(page_quotes: DataFrame) -> DataFrame:
    """The Saturdays with at least one saved page."""
    d = utc_date("fetched_at")
    return page_quotes.select(d.alias("updatedat")).filter(F.dayofweek("updatedat") == SATURDAY).distinct()


def weekly_quotes(universe: DataFrame, page_quotes: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The quotes table of one Saturday: every accepted constituent, priced from that day's pages.

    Pages of symbols outside the universe are ignored; unquoted symbols keep NULL prices.
    """
    day = F.lit(run_date).cast("date")
    todays = page_quote_per_day(page_quotes.filter(utc_date("fetched_at") == day))
    return universe.select("company", "industry", "symbol").join(todays.drop("updatedat", "page_id"), "symbol", "left").select(
        "company", "industry", "symbol", "ltp", "yearlyhigh", day.alias("updatedat")
    )


def quoted_weekly(universe: DataFrame, page_quotes: DataFrame) -> DataFrame:
    """Quoted rows of every scrape Saturday at once: accepted symbols with a readable page that day."""
    per_day = page_quote_per_day(page_quotes).filter(F.dayofweek("updatedat") == SATURDAY)
    return per_day.join(universe.select("symbol", "company", "industry"), "symbol").select(
        "company", "industry", "symbol", "ltp", "yearlyhigh", "updatedat"
    )


def fetch_plan(universe: DataFrame, page_quotes: DataFrame, base: str = QUOTE_PAGES) -> DataFrame:
    """Every accepted symbol's page address, when it was last read and the scrape days missed since.

    A day on which any page was saved is a scrape day.  A symbol that was never read missed them all.
    """
    days = page_quotes.select(utc_date("fetched_at").alias("read_on")).filter("read_on IS NOT NULL").distinct()
    n_days = days.count()
    later = days.withColumn("n_later", F.row_number().over(Window.orderBy(F.desc("read_on"))) - 1)
    read = page_quotes.filter(~F.col("error")).groupBy("symbol").agg(F.max("fetched_at").alias("last_read_at"))
    missed = read.withColumn("read_on", utc_date("last_read_at")).join(later, "read_on")
    return universe.select("symbol").join(missed, "symbol", "left").select(
        "symbol", quote_url("symbol", base).alias("url"), "last_read_at", F.coalesce("n_later", F.lit(n_days)).cast("bigint").alias("n_missed")
    )


def filled_weekly(universe: DataFrame, page_quotes: DataFrame, records: DataFrame, bars: DataFrame, days: list[dt.date]) -> DataFrame:
    """Quotes of every accepted symbol on the Saturdays ``days``, from the first ``source`` that has one.

    A page of that day comes first, then the feed's latest full record of the
    seven days up to it, then the latest close of these days with the greatest
    high of the year.  Without any of them the prices and ``source`` are NULL.
    """

    def week(day):
        return F.next_day(F.date_sub(day, 1), "Sat").alias("updatedat")

    def quotes(rows: DataFrame, source: str) -> DataFrame:
        return rows.filter(F.col("updatedat").isin(days)).select("symbol", "updatedat", F.struct("ltp", "yearlyhigh", F.lit(source).alias("source")).alias(source))

    full = records.filter("ltp IS NOT NULL AND yearlyhigh IS NOT NULL").withColumn("updatedat", week(utc_date("timestamp")))
    # No window of these Saturdays reaches further back; without this the whole history would be sorted.
    bars = bars.filter(F.col("trade_date").between(min(days) - dt.timedelta(days=364), max(days)))
    closes = bars.filter("close IS NOT NULL").groupBy("symbol", week("trade_date")).agg(F.max_by("close", "trade_date").alias("ltp"))
    closes = closes.filter(F.col("updatedat").isin(days))
    highs = extremes_at(bars, closes.select("symbol", F.col("updatedat").alias("as_of"))).filter("high_w IS NOT NULL")
    closes = closes.join(highs.select("symbol", F.col("as_of").alias("updatedat"), F.col("high_w").alias("yearlyhigh")), ["symbol", "updatedat"])
    out = universe.select("company", "industry", "symbol", F.explode(F.lit(days)).alias("updatedat"))
    for source, rows in (("page", page_quote_per_day(page_quotes)), ("feed", latest_quotes(full, ("symbol", "updatedat"))), ("bars", closes)):
        out = out.join(quotes(rows, source), ["symbol", "updatedat"], "left")
    return out.withColumn("q", F.coalesce("page", "feed", "bars")).select("company", "industry", "symbol", "q.ltp", "q.yearlyhigh", "updatedat", "q.source")


EXCHANGE_PRICES = ("ltp", "day_high", "yearlyhigh", "yearlylow")


def judge_exchange_quotes(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct snapshot rows with ``reason`` NULL when accepted.

    A (symbol, quote_date) with more than one distinct row is rejected whole
    (``conflicting_rows``); a symbol that is not an accepted constituent is
    rejected (``unknown_symbol``).
    """
    distinct_rows = raw.distinct()
    n = F.count("*").over(Window.partitionBy("symbol", "quote_date"))
    known = universe.select("symbol", "company", "industry", F.lit(True).alias("_known"))
    judged = distinct_rows.withColumn("_n", n).join(known, "symbol", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_symbol")).when(F.col("_n") > 1, F.lit("conflicting_rows"))
    return judged.withColumn("reason", reason).drop("_n", "_known")


def exchange_quotes(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """One validated quote per constituent and snapshot date, with company and industry."""
    return (
        judge_exchange_quotes(raw, universe)
        .filter(F.col("reason").isNull())
        .select("symbol", "quote_date", "company", "industry", *EXCHANGE_PRICES)
    )


def quotes_from_bars(bars: DataFrame, days: int = 365) -> DataFrame:
    """Weekly snapshots for every Saturday D of the bar history, derived from clean bars.

    For each symbol with a bar in (D - days, D]: the last bar's date, close
    and high, and the greatest high and least low over the window.  Probe
    Saturdays are generated per symbol over the span its bars can reach, and
    the window values come from the block decomposition of
    :func:`ridgeline.operators.bars.extremes_at`.
    """
    span = bars.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return bars.sparkSession.createDataFrame([], QUOTES_FROM_BARS_SCHEMA)
    first_sat = F.next_day(F.date_sub(F.lit(span["lo"]), 1), "Sat")
    last_sat = F.date_sub(F.next_day(F.lit(span["hi"]), "Sat"), 7)
    bounds = bars.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    probes = bounds.select(
        "symbol",
        F.explode(
            saturdays(F.greatest(F.next_day(F.date_sub("first", 1), "Sat"), first_sat), F.least(F.date_add("last", days - 1), last_sat))
        ).alias("as_of"),
    )
    found = extremes_at(bars, probes, days)
    return found.select(
        "symbol",
        "as_of",
        F.col("last.trade_date").alias("last_trade_date"),
        F.col("last.close").alias("ltp"),
        F.col("last.high").alias("day_high"),
        F.col("high_w").alias("yearlyhigh"),
        F.col("low_w").alias("yearlylow"),
    )


QUOTES_FROM_BARS_SCHEMA = (
    "symbol string, as_of date, last_trade_date date, ltp decimal(18,2), day_high decimal(18,2), "
    "yearlyhigh decimal(18,2), yearlylow decimal(18,2)"
)
