"""Loading jobs: the universe, clean bars, exchange snapshots, page quotes and coverage reports.

Jobs that store a table write it under a folder given by the caller (or a
fresh run folder under ``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.functions.columns import QUOTE_PAGES, as_date, on_utc_day, on_utc_days, utc_date
from ridgeline.operators import bars as bar_ops
from ridgeline.operators import quotes as quote_ops
from ridgeline.operators.quality import count_breaches
from ridgeline.operators.universe import DEFAULT_AS_OF, accepted_universe, rejected_constituents, universe_checks
from ridgeline.plans.common import Inputs
from ridgeline.session import cut_lineage, new_run_dir
from ridgeline.sources.pages import extract_quotes
from ridgeline.sources.store import read_partitions, replace_partitions
from ridgeline.sources.tables import read_constituents_csv


class ValidationError(RuntimeError):
    """A table failed the checks it must pass before it is stored."""


def load_constituents(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None, csv: str | None = None
) -> DataFrame:
    """Validate the delivered constituent list and replace the stored universe with the accepted rows.

    The list is the ``constituents`` table of ``root``, or the CSV file ``csv`` if given.

    Rejected rows go to ``quarantine`` with the check they fail.  The accepted
    rows are checked again (unique and non-NULL symbol, non-NULL company,
    lengths) and only then overwrite ``universe``; the same input always
    leaves the same table.
    """
    inp = Inputs(spark, root, as_date(as_of))
    store = store or new_run_dir(spark, "load_constituents")
    delivered = read_constituents_csv(spark, csv) if csv else inp.raw("constituents")
    rejected_constituents(delivered).write.mode("overwrite").parquet(f"{store}/quarantine")
    accepted = accepted_universe(delivered, inp.as_of)
    breaches = count_breaches(universe_checks(accepted))
    if breaches:
        raise ValidationError(f"accepted universe fails {breaches} checks; stored universe left unchanged")
    accepted.write.mode("overwrite").parquet(f"{store}/universe")
    return spark.read.schema(schemas.UNIVERSE).parquet(f"{store}/universe")


def clean_daily_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean vendor bars and store them partitioned by year.

    Bars of unknown tickers go to ``quarantine``; keys delivered with
    conflicting rows are reported in ``conflicts``.  The stored bars keep a
    ``conflicting`` flag from the same aggregation that picks the winners, so
    the bars are shuffled once and the report is a filtered read of one
    boolean column (row groups without a conflict are skipped by their
    statistics).
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "clean_daily_bars")
    raw = inp.raw("daily_bars")
    bar_ops.unknown_bars(raw, inp.universe).write.mode("overwrite").parquet(f"{store}/quarantine")
    flagged = bar_ops.clean_bars_flagged(raw, inp.universe)
    replace_partitions(flagged.withColumn("year", F.year("trade_date")), f"{store}/bars", ["year"])
    stored = spark.read.parquet(f"{store}/bars")
    stored.filter(F.col("conflicting")).select("symbol", "trade_date").write.mode("overwrite").parquet(f"{store}/conflicts")
    return stored.select(*schemas.CLEAN_BARS.fieldNames())


def bars_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor ticker: repeats, conflicting dates, missing closes, impossible ranges, mapping."""
    inp = Inputs(spark, root)
    return bar_ops.bars_quality_report(inp.raw("daily_bars"), inp.universe)


def load_exchange_quotes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate monthly exchange snapshots and store one quote per constituent and date.

    Unknown symbols and conflicting (symbol, quote_date) rows go to
    ``quarantine`` with their reason; accepted rows are written partitioned by
    quote_date, replacing reloaded dates only.
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "load_exchange_quotes")
    judged = quote_ops.judge_exchange_quotes(inp.raw("exchange_quotes"), inp.universe)
    judged.filter(F.col("reason").isNotNull()).select(*schemas.EXCHANGE_QUOTES.fieldNames(), "reason").write.mode(
        "overwrite"
    ).parquet(f"{store}/quarantine")
    accepted = judged.filter(F.col("reason").isNull()).select(
        "symbol", "quote_date", "company", "industry", *quote_ops.EXCHANGE_PRICES
    )
    replace_partitions(accepted, f"{store}/quotes", ["quote_date"], judged.select("quote_date"))
    return read_partitions(spark, f"{store}/quotes", accepted.schema, ["quote_date"])


def extract_page_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Last price and 52-week high of every saved quote page, flagging unreadable pages."""
    return Inputs(spark, root).page_quotes


def weekly_quote_load(spark: SparkSession, root: str, run_date=quote_ops.DEFAULT_RUN_DATE, store: str | None = None) -> DataFrame:
    """The quotes table of one Saturday, stored in its date partition (a reload replaces it)."""
    inp = Inputs(spark, root)
    run_date = as_date(run_date)
    store = store or new_run_dir(spark, "weekly_quote_load")
    day_pages = inp.raw("quote_pages").filter(on_utc_day("fetched_at", run_date))
    quotes = quote_ops.weekly_quotes(inp.universe, extract_quotes(day_pages), run_date)
    today = spark.range(1).select(F.lit(run_date).cast("date").alias("updatedat"))
    replace_partitions(quotes, f"{store}/quotes", ["updatedat"], today)
    return (
        read_partitions(spark, f"{store}/quotes", schemas.QUOTES, ["updatedat"])
        .filter(F.col("updatedat") == F.lit(run_date).cast("date"))
        .select(*schemas.QUOTES.fieldNames())
    )


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every accepted constituent, how much data each source holds for it."""
    inp = Inputs(spark, root)
    bars = inp.bars.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date")
    )
    quotes = inp.raw("exchange_quotes").distinct().groupBy("symbol").agg(F.count("*").alias("n_quotes"))
    pages = inp.page_quotes.groupBy("symbol").agg(F.count("*").alias("n_pages"), F.count_if("error").alias("n_page_errors"))
    feed = inp.records.groupBy("symbol").agg(F.count("*").alias("n_feed_records"))
    out = inp.universe.select("symbol")
    for part in (bars, quotes, pages, feed):
        out = out.join(part, "symbol", "left")
    counts = ("n_bars", "n_quotes", "n_pages", "n_page_errors", "n_feed_records")
    return out.select(
        "symbol",
        F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
        "first_trade_date",
        "last_trade_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[1:]],
    )


def page_fetch_plan(spark: SparkSession, root: str, base: str = QUOTE_PAGES) -> DataFrame:
    """What to fetch at the next scrape: every constituent's page address and how long it has gone unread."""
    inp = Inputs(spark, root)
    return quote_ops.fetch_plan(inp.universe, cut_lineage(inp.page_quotes.select("symbol", "fetched_at", "error")), base)


def weekly_quotes_filled(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quotes of every scrape Saturday, with the feed or the vendor bars in place of unreadable and missing pages.

    They are stored by run date, and a repeated load replaces its dates.
    """
    inp = Inputs(spark, root)
    path = f"{store or new_run_dir(spark, 'weekly_quotes_filled')}/quotes"
    dates = cut_lineage(quote_ops.scrape_dates(inp.raw("quote_pages").select("fetched_at")))
    days = sorted(r.updatedat for r in dates.collect())
    if not days:
        return spark.createDataFrame([], schemas.FILLED_QUOTES)
    pages = extract_quotes(inp.raw("quote_pages").filter(on_utc_days("fetched_at", days)))
    replace_partitions(quote_ops.filled_weekly(inp.universe, pages, inp.records, inp.bars, days), path, ["updatedat"], dates)
    return read_partitions(spark, path, schemas.FILLED_QUOTES, ["updatedat"])


def page_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape day: constituents fetched, readable, refetched and missed, and unknown pages."""
    inp = Inputs(spark, root)
    n_universe = inp.universe.count()
    known = inp.universe.select("symbol", F.lit(True).alias("known"))
    pages = inp.page_quotes.withColumn("day", utc_date("fetched_at")).join(known, "symbol", "left")
    per_symbol = pages.filter(F.col("known").isNotNull()).groupBy("day", "symbol").agg(
        F.count("*").alias("n"), F.count_if(~F.col("error")).alias("n_ok")
    )
    accepted = per_symbol.groupBy("day").agg(
        F.count("*").alias("n_fetched"),
        F.count_if(F.col("n_ok") > 0).alias("n_readable"),
        F.count_if(F.col("n") > 1).alias("n_refetched"),
    )
    unknown = pages.groupBy("day").agg(F.count_if(F.col("known").isNull()).alias("n_unknown"))
    out = unknown.join(accepted, "day", "left")
    fetched = F.coalesce("n_fetched", F.lit(0))
    return out.select(
        "day",
        F.lit(n_universe).cast("bigint").alias("n_universe"),
        fetched.cast("bigint").alias("n_fetched"),
        F.coalesce("n_readable", F.lit(0)).cast("bigint").alias("n_readable"),
        F.coalesce("n_refetched", F.lit(0)).cast("bigint").alias("n_refetched"),
        (F.lit(n_universe) - fetched).cast("bigint").alias("n_missing"),
        F.col("n_unknown").cast("bigint").alias("n_unknown"),
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, registered under their names.
# ----------------------------------------------------------------------------

CLEANED_CONSTITUENTS_SQL = """
SELECT DISTINCT
  nullif(regexp_replace(company, '^\\s+|\\s+$', '', 'g'), '') AS company,
  nullif(regexp_replace(industry, '^\\s+|\\s+$', '', 'g'), '') AS industry,
  nullif(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'), '') AS symbol,
  nullif(regexp_replace(series, '^\\s+|\\s+$', '', 'g'), '') AS series,
  nullif(regexp_replace(isin, '^\\s+|\\s+$', '', 'g'), '') AS isin
FROM constituents
"""

ACCEPTED_UNIVERSE_SQL = f"""
WITH cleaned AS ({CLEANED_CONSTITUENTS_SQL}),
counted AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM cleaned)
SELECT company, industry, symbol, series, isin, DATE '2024-12-31' AS as_of
FROM counted
WHERE symbol IS NOT NULL AND company IS NOT NULL AND n = 1
  AND length(symbol) <= 20 AND length(company) <= 200 AND coalesce(length(industry), 0) <= 100
"""

CLEAN_BARS_SQL = f"""
WITH universe AS ({ACCEPTED_UNIVERSE_SQL}),
mapped AS (
  SELECT CASE WHEN ticker LIKE '%.NS' THEN left(ticker, length(ticker) - 3) ELSE ticker END AS symbol,
         trade_date, open, high, low, close, volume
  FROM daily_bars
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             open DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM mapped WHERE symbol IN (SELECT symbol FROM universe)
)
SELECT symbol, trade_date, open, high, low, close, volume FROM ranked WHERE rn = 1
"""

BARS_QUALITY_SQL = f"""
WITH universe AS ({ACCEPTED_UNIVERSE_SQL}),
d AS (SELECT DISTINCT * FROM daily_bars),
per_date AS (SELECT ticker, trade_date, count(*) AS v FROM d GROUP BY ALL),
t AS (
  SELECT ticker,
    count(*) FILTER (WHERE close IS NULL) AS n_null_close,
    count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                     AND (low > least(open, close) OR high < greatest(open, close))) AS n_bad_range,
    count(*) AS n_distinct, min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM d GROUP BY ticker
),
r AS (SELECT ticker, count(*) AS n_rows FROM daily_bars GROUP BY ticker),
c AS (SELECT ticker, count(*) FILTER (WHERE v > 1) AS n_conflicts FROM per_date GROUP BY ticker)
SELECT t.ticker, r.n_rows::BIGINT AS n_rows, (r.n_rows - t.n_distinct)::BIGINT AS n_repeats,
       c.n_conflicts::BIGINT AS n_conflicts, t.n_null_close::BIGINT AS n_null_close,
       t.n_bad_range::BIGINT AS n_bad_range, t.first_date, t.last_date,
       (CASE WHEN t.ticker LIKE '%.NS' THEN left(t.ticker, length(t.ticker) - 3) ELSE t.ticker END)
         IN (SELECT symbol FROM universe) AS known
FROM t JOIN r USING (ticker) JOIN c USING (ticker)
"""

EXCHANGE_QUOTES_SQL = f"""
WITH universe AS ({ACCEPTED_UNIVERSE_SQL}),
d AS (SELECT DISTINCT * FROM exchange_quotes),
ok AS (SELECT *, count(*) OVER (PARTITION BY symbol, quote_date) AS n FROM d)
SELECT ok.symbol, ok.quote_date, u.company, u.industry, ok.ltp, ok.day_high, ok.yearlyhigh, ok.yearlylow
FROM ok JOIN universe u USING (symbol) WHERE n = 1
"""
