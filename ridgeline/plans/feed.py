"""Quote feed jobs: ingestion, rejects, latest and daily quotes, audits, and the feed-driven weekly replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridgeline import schemas
from ridgeline.operators import feed as feed_ops
from ridgeline.operators import screens
from ridgeline.operators import signals as sig
from ridgeline.plans.common import Inputs
from ridgeline.session import cut_lineage, new_run_dir, prepare
from ridgeline.sources import feed as feed_src
from ridgeline.plans.loading import ACCEPTED_UNIVERSE_SQL
from ridgeline.sources.store import RunLog, null_safe_anti_join, path_exists, read_partitions, replace_partitions

_LINES = StructType([*schemas.FEED_RECORDS.fields, *schemas.FEED_REJECTS.fields[2:], StructField("kind", StringType())])


def ingest_quote_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the ``quote_feed`` table under the closed record schema; see :func:`ingest_lines`."""
    return ingest_lines(Inputs(spark, root).raw("quote_feed"), store or new_run_dir(spark, "ingest_quote_feed"))


def ingest_feed_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load landing files of newline-delimited JSON messages; see :func:`ingest_lines`."""
    return ingest_lines(feed_src.read_line_files(prepare(spark), folder), store)


def ingest_lines(lines: DataFrame, store: str) -> DataFrame:
    """Append the records of feed lines to ``store``, set bad lines aside, and return all stored records.

    Each line is judged once and written to the partition of its outcome, records
    and quarantine in one commit.  Landing files do not change, so lines of
    files that the store already holds are passed over and a load can be repeated.
    The streaming ingest in :mod:`ridgeline.streaming.feed` does the same file by file.
    """
    spark = lines.sparkSession
    path = f"{store}/lines"
    if path_exists(spark, path):
        lines = null_safe_anti_join(lines, _stored_lines(spark, store).select("file_name").distinct(), ["file_name"])
    judged = feed_src.classify_lines(lines).filter("kind != 'skip'")
    rejected = F.when(F.col("kind") == "reject", F.col("line"))
    judged.withColumn("line", rejected).select(*_LINES.fieldNames()).write.mode("append").partitionBy("kind").parquet(path)
    return feed_src.feed_records(_stored_lines(spark, store))


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines that :func:`ingest_lines` set aside, with their reason."""
    return feed_src.feed_rejects(_stored_lines(spark, store))


def _stored_lines(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_LINES).parquet(f"{store}/lines")


def quote_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines set aside by ingestion, each with the first reason it was rejected."""
    return feed_src.feed_rejects(Inputs(spark, root).feed)


def latest_feed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The latest quote per symbol over the whole feed; late records never override newer ones."""
    return feed_ops.latest_quotes(Inputs(spark, root).records)


def feed_daily_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The feed in the quotes-table shape: one dated quote per universe symbol and UTC day."""
    inp = Inputs(spark, root)
    return feed_ops.daily_quotes(inp.records, inp.universe)


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: line counts by outcome, newest record time and the file's bookmark."""
    return feed_ops.file_audit(Inputs(spark, root).feed)


def feed_distinct_symbols_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols and record lines per UTC day, for monitoring coverage."""
    return feed_ops.distinct_symbols_per_day(Inputs(spark, root).records)


def feed_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived after a newer record of their symbol, with their lateness in seconds.

    The usable records are cut from their lineage once: the lateness test reads
    them in two branches (per-bucket maxima and the in-bucket running maximum),
    and the cut keeps the JSON parse to a single pass.
    """
    records = Inputs(spark, root).records
    return feed_ops.late_records(cut_lineage(feed_ops.usable_records(records)))


def late_record_impact(spark: SparkSession, root: str) -> DataFrame:
    """Picks of the weekly near-high list that would have differed had late feed records arrived in time."""
    inp = Inputs(spark, root)
    records = inp.records.select("symbol", "company", "timestamp", "received_at", "ltp", "yearlyhigh")
    return feed_ops.late_record_impact(cut_lineage(records), inp.universe)


def feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Record lines delivered more than once, with copy counts and first and last files."""
    judged = Inputs(spark, root).feed
    lines = judged.filter(F.col("kind") == "record").select("line", "received_at", "file_name", "line_no")
    return feed_ops.redeliveries(lines)


def feed_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: open, high, low, close and distinct record count of feed prices."""
    return feed_ops.daily_summary(Inputs(spark, root).records)


def weekly_signal_run_from_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The weekly buy/sell replay fed by the quote feed: Saturday quotes from each symbol's latest record.

    With a ``store``, only Saturdays that it does not hold yet are ranked.
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "weekly_signal_run_from_feed")
    records = cut_lineage(inp.records)
    runs = cut_lineage(sig.index_runs(feed_ops.feed_saturdays(records)))
    path, log = f"{store}/rankings", RunLog(spark, f"{store}/_ranked")
    done = set(log.completed())
    pending = [r.run_date for r in runs.orderBy("k").collect() if r.run_date not in done]
    if pending:
        quotes = feed_ops.saturday_quotes(records, inp.universe).filter(F.col("updatedat").isin(pending))
        replace_partitions(screens.rankings(quotes), path, ["updatedat"], spark.createDataFrame([(d,) for d in pending], "updatedat date"))
        log.record(*pending)
    elif not done:
        return spark.createDataFrame([], schemas.SIGNALS)
    ranks = read_partitions(spark, path, schemas.RANKINGS, ["updatedat"])
    final = sig.replay_signals(sig.listings(ranks, runs), runs)
    final.write.mode("overwrite").parquet(f"{store}/signals")
    return spark.read.schema(schemas.SIGNALS).parquet(f"{store}/signals")


def publish_quote_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Turn readable quote pages of constituents into feed records and write them as JSON record lines.

    The lines are written as text files under ``records``; they load back
    through the feed ingestion unchanged.
    """
    inp = Inputs(spark, root)
    store = store or new_run_dir(spark, "publish_quote_records")
    pages = inp.page_quotes.filter(~F.col("error"))
    rows = pages.join(inp.universe.select("symbol", "company"), "symbol").select(
        "page_id", "company", F.col("fetched_at").alias("timestamp"), "symbol", "ltp", "yearlyhigh"
    )
    rows.write.mode("overwrite").parquet(f"{store}/published")
    published = spark.read.parquet(f"{store}/published")
    feed_src.record_lines(published).write.mode("overwrite").text(f"{store}/records")
    return published.select("page_id", "company", "timestamp", "symbol", "ltp", "yearlyhigh")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, registered under their names.
# ----------------------------------------------------------------------------

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'INTEGER', 'UINTEGER')"

JUDGED_FEED_LINES_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS top FROM quote_feed
),
f AS (
  SELECT *,
    CASE WHEN top = 'OBJECT' THEN line->>'$.type' END AS mtype,
    CASE WHEN top = 'OBJECT' THEN line->>'$.stream' END AS stream,
    CASE WHEN top = 'OBJECT' THEN json_type(line, '$.record') END AS rtype,
    CASE WHEN top = 'OBJECT' THEN line->>'$.record.timestamp' END AS ts_text,
    CASE WHEN top = 'OBJECT' THEN json_type(line, '$.record.timestamp') END AS t_ts,
    CASE WHEN top = 'OBJECT' THEN json_type(line, '$.record.company') END AS t_company,
    CASE WHEN top = 'OBJECT' THEN json_type(line, '$.record.symbol') END AS t_symbol,
    CASE WHEN top = 'OBJECT' THEN json_type(line, '$.record.ltp') END AS t_ltp,
    CASE WHEN top = 'OBJECT' THEN json_type(line, '$.record.yearlyhigh') END AS t_high,
    CASE WHEN top = 'OBJECT' THEN line->>'$.value.bookmarks.momentum_stream.timestamp' END AS bm_text
  FROM p
),
g AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
         THEN try_cast(ts_text AS TIMESTAMPTZ) END AS ts
  FROM f
)
SELECT *,
  CASE
    WHEN top IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
    WHEN mtype IN ('SCHEMA', 'STATE') THEN NULL
    WHEN mtype IS DISTINCT FROM 'RECORD' OR stream IS DISTINCT FROM 'momentum_stream' OR rtype IS DISTINCT FROM 'OBJECT' THEN 'unknown_message'
    WHEN len(list_filter(json_keys(line, '$.record'), lambda k: k NOT IN ('company', 'timestamp', 'symbol', 'ltp', 'yearlyhigh'))) > 0 THEN 'extra_field'
    WHEN coalesce(t_company NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(t_symbol NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(t_ts NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(t_ltp NOT IN {_NUMBER_TYPES} AND t_ltp <> 'NULL', false)
      OR coalesce(t_high NOT IN {_NUMBER_TYPES} AND t_high <> 'NULL', false)
      OR (t_ts = 'VARCHAR' AND ts IS NULL) THEN 'wrong_type'
  END AS reason,
  top = 'OBJECT' AND mtype IN ('SCHEMA', 'STATE') AS skipped
FROM g
"""

FEED_RECORDS_SQL = f"""
SELECT file_name, line_no, received_at, ts AS timestamp,
       line->>'$.record.company' AS company, line->>'$.record.symbol' AS symbol,
       (line->>'$.record.ltp')::DECIMAL(18,2) AS ltp, (line->>'$.record.yearlyhigh')::DECIMAL(18,2) AS yearlyhigh
FROM ({JUDGED_FEED_LINES_SQL}) WHERE reason IS NULL AND NOT skipped
"""

FEED_REJECTS_SQL = f"""
SELECT file_name, line_no, reason, line FROM ({JUDGED_FEED_LINES_SQL}) WHERE reason IS NOT NULL
"""

LATEST_FEED_QUOTES_SQL = f"""
WITH r AS (SELECT * FROM ({FEED_RECORDS_SQL}) WHERE symbol IS NOT NULL AND timestamp IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, ltp DESC NULLS LAST,
                                   yearlyhigh DESC NULLS LAST, company DESC NULLS LAST) AS rn FROM r)
SELECT symbol, timestamp, company, ltp, yearlyhigh FROM o WHERE rn = 1
"""

FEED_DAILY_QUOTES_SQL = f"""
WITH universe AS ({ACCEPTED_UNIVERSE_SQL}),
r AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS updatedat FROM ({FEED_RECORDS_SQL})
      WHERE symbol IS NOT NULL AND timestamp IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol, updatedat ORDER BY timestamp DESC, ltp DESC NULLS LAST,
                                   yearlyhigh DESC NULLS LAST, company DESC NULLS LAST) AS rn FROM r)
SELECT u.company, u.industry, o.symbol, o.ltp, o.yearlyhigh, o.updatedat
FROM o JOIN universe u USING (symbol) WHERE rn = 1
"""

FEED_LATE_RECORDS_SQL = f"""
WITH r AS (SELECT * FROM ({FEED_RECORDS_SQL}) WHERE symbol IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT *, max(timestamp) OVER (PARTITION BY symbol ORDER BY received_at, file_name, line_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM r)
SELECT file_name, line_no, symbol, timestamp, received_at,
       (epoch_us(newest) - epoch_us(timestamp))::DOUBLE / 1e6 AS lateness_seconds
FROM m WHERE newest > timestamp
"""

FEED_REDELIVERIES_SQL = f"""
WITH j AS (SELECT * FROM ({JUDGED_FEED_LINES_SQL}) WHERE reason IS NULL AND NOT skipped)
SELECT line, count(*)::BIGINT AS n_copies,
       arg_min(file_name, (received_at, file_name, line_no)) AS first_file,
       arg_max(file_name, (received_at, file_name, line_no)) AS last_file
FROM j GROUP BY line HAVING count(*) > 1
"""

FEED_DISTINCT_SYMBOLS_SQL = f"""
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(DISTINCT symbol)::BIGINT AS n_symbols, count(*)::BIGINT AS n_records
FROM ({FEED_RECORDS_SQL}) WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
"""

FEED_FILE_AUDIT_SQL = f"""
WITH j AS ({JUDGED_FEED_LINES_SQL}),
a AS (
  SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (WHERE reason IS NULL AND NOT coalesce(skipped, false)) AS n_records,
    count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejects,
    max(ts) FILTER (WHERE reason IS NULL AND NOT coalesce(skipped, false)) AS max_timestamp,
    arg_max(CASE WHEN regexp_full_match(bm_text,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
                 THEN try_cast(bm_text AS TIMESTAMPTZ) END,
            line_no) FILTER (WHERE top = 'OBJECT' AND mtype = 'STATE') AS bookmark
  FROM j GROUP BY file_name
)
SELECT file_name, n_lines::BIGINT AS n_lines, n_records::BIGINT AS n_records, n_rejects::BIGINT AS n_rejects,
       max_timestamp, bookmark, coalesce(bookmark IS NOT NULL AND max_timestamp > bookmark, false) AS behind
FROM a
"""
