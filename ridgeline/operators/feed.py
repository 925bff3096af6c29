"""Quote feed analytics: latest quotes, daily quotes, lateness, redeliveries and audits.

The feed is skewed (one symbol can carry a large share of all records), so
per-symbol work is done with aggregations that combine map-side, and the one
ordered scan per symbol (lateness) is split into arrival buckets of a minute whose
carried-in maxima come from a small per-bucket aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.columns import saturdays, utc_date
from ridgeline.operators.screens import listed_per_date, rankings

QUOTE_COLUMNS = ("symbol", "timestamp", "company", "ltp", "yearlyhigh")


def usable_records(records: DataFrame) -> DataFrame:
    """Valid records that name a symbol and a time."""
    return records.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def _latest_struct() -> F.Column:
    # Greatest timestamp, then ltp, then yearlyhigh (NULL lowest); exact ties take the greatest company.
    return F.max(F.struct("timestamp", "ltp", "yearlyhigh", "company")).alias("q")


def latest_quotes(records: DataFrame, keys=("symbol",)) -> DataFrame:
    """The latest quote per key; arrival order and repeated lines do not matter."""
    return (
        usable_records(records)
        .groupBy(*keys)
        .agg(_latest_struct())
        .select(*keys, *[F.col(f"q.{c}").alias(c) for c in ("timestamp", "company", "ltp", "yearlyhigh")])
    )


def daily_quotes(records: DataFrame, universe: DataFrame) -> DataFrame:
    """One dated quote per universe symbol and UTC day, shaped like the quotes table."""
    per_day = latest_quotes(usable_records(records).withColumn("updatedat", utc_date("timestamp")), ("symbol", "updatedat"))
    return per_day.join(universe.select("symbol", "company", "industry").withColumnRenamed("company", "u_company"), "symbol").select(
        F.col("u_company").alias("company"), "industry", "symbol", "ltp", "yearlyhigh", "updatedat"
    )


def saturday_quotes(records: DataFrame, universe: DataFrame) -> DataFrame:
    """For every Saturday R of the feed's span, each accepted symbol's latest record before R 00:00 UTC.

    Records are reduced to one best record per (symbol, week ending at the
    next Saturday), then carried forward with a running maximum over a dense
    weekly grid per symbol: work proportional to symbols times weeks.
    """
    usable = usable_records(records).join(universe.select("symbol"), "symbol", "left_semi")
    day = utc_date("timestamp")
    span = records.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if span is None or span["lo"] is None:
        return records.sparkSession.createDataFrame([], "company string, industry string, symbol string, ltp decimal(18,2), yearlyhigh decimal(18,2), updatedat date")
    first_sat = F.next_day(F.date_sub(F.lit(span["lo"]), 1), "Sat")
    last_sat = F.date_sub(F.next_day(F.lit(span["hi"]), "Sat"), 7)
    weekly = usable.withColumn("updatedat", F.next_day(day, "Sat")).groupBy("symbol", "updatedat").agg(_latest_struct())
    starts = weekly.groupBy("symbol").agg(F.min("updatedat").alias("first"))
    grid = starts.select("symbol", F.explode(saturdays(F.greatest("first", first_sat), last_sat)).alias("updatedat"))
    w = Window.partitionBy("symbol").orderBy("updatedat").rowsBetween(Window.unboundedPreceding, 0)
    carried = grid.join(weekly, ["symbol", "updatedat"], "left").withColumn("q", F.max("q").over(w)).filter(F.col("q").isNotNull())
    return carried.join(universe.select("symbol", "company", "industry"), "symbol").select(
        "company", "industry", "symbol", F.col("q.ltp").alias("ltp"), F.col("q.yearlyhigh").alias("yearlyhigh"), "updatedat"
    )


def carried_quotes(records: DataFrame, counts_from, saturdays_from, saturdays_to) -> DataFrame:
    """Each symbol's latest record on every Saturday of a span, among those that count by then.

    ``counts_from`` gives the first Saturday on which a record counts.
    """
    first = F.greatest(counts_from, F.lit(saturdays_from))
    weekly = records.withColumn("updatedat", first).filter(F.col("updatedat") <= F.lit(saturdays_to)).groupBy("symbol", "updatedat").agg(_latest_struct())
    following = F.lead("updatedat").over(Window.partitionBy("symbol").orderBy("updatedat"))
    so_far = Window.partitionBy("symbol").orderBy("updatedat").rowsBetween(Window.unboundedPreceding, 0)
    newest = weekly.select("symbol", "updatedat", F.max("q").over(so_far).alias("q"), F.coalesce(F.date_sub(following, 7), F.lit(saturdays_to)).alias("until"))
    return newest.select("symbol", "q.ltp", "q.yearlyhigh", F.explode(saturdays("updatedat", "until")).alias("updatedat"))


def late_record_impact(records: DataFrame, universe: DataFrame) -> DataFrame:
    """Where late records would have changed the weekly near-high list, had they arrived in time.

    For every Saturday of the span in which records arrived, the list is drawn up once from the
    records received by then and once from all records sent by then.  Symbols on either list are
    given with their price and rank in both, NULL where there is none.
    """
    names = universe.select("symbol", "company")
    records = records.filter("timestamp IS NOT NULL").join(names.select("symbol"), "symbol", "left_semi")
    span = records.agg(F.min(utc_date("received_at")).alias("lo"), F.max(utc_date("received_at")).alias("hi"))
    first, last = span.select(F.next_day(F.date_sub("lo", 1), "Sat"), F.date_sub(F.next_day("hi", "Sat"), 7)).first()
    if first is None or first > last:
        return records.sparkSession.createDataFrame([], IMPACT_FIELDS)
    sent = utc_date("timestamp")
    out = None
    for side, counts in (("known", F.greatest(sent, utc_date("received_at"))), ("final", sent)):
        quotes = carried_quotes(records, F.next_day(counts, "Sat"), first, last)
        listed = listed_per_date(rankings(quotes.join(names, "symbol"))).select("symbol", "updatedat", F.col("diff_rank").alias(f"{side}_rank"))
        own = quotes.select("symbol", "updatedat", F.col("ltp").alias(f"{side}_ltp")).join(listed, ["symbol", "updatedat"], "left")
        out = own if out is None else out.join(own, ["symbol", "updatedat"], "full")
    return out.filter("known_rank IS NOT NULL OR final_rank IS NOT NULL").select(
        F.col("updatedat").alias("run_date"), "symbol", "known_ltp", "final_ltp", "known_rank", "final_rank"
    )


IMPACT_FIELDS = "run_date date, symbol string, known_ltp decimal(18,2), final_ltp decimal(18,2), known_rank bigint, final_rank bigint"


def feed_saturdays(records: DataFrame) -> DataFrame:
    """Every Saturday from the first to the last UTC date of record timestamps, also of records without a symbol."""
    day = utc_date("timestamp")
    span = records.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return span.select(
        F.explode(saturdays(F.next_day(F.date_sub("lo", 1), "Sat"), F.date_sub(F.next_day("hi", "Sat"), 7))).alias("updatedat")
    )


def late_records(records: DataFrame, bucket: str = "minute") -> DataFrame:
    """Records that arrived after a newer record of their symbol, with how far behind they were.

    Arrival order is (received_at, file_name, line_no).  The newest earlier
    timestamp is the greater of a running maximum inside the record's arrival
    bucket and the maximum of all earlier buckets of its symbol, so no window
    partition holds more than one symbol-bucket.  There may be nearly as many
    buckets as records, so the two are merged and the buckets never broadcast.
    """
    usable = usable_records(records).withColumn("bucket", F.date_trunc(bucket, "received_at"))
    order = ("received_at", "file_name", "line_no")
    inside = Window.partitionBy("symbol", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = usable.groupBy("symbol", "bucket").agg(F.max("timestamp").alias("bucket_max"))
    earlier = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("symbol", "bucket", F.max("bucket_max").over(earlier).alias("carry_in"))
    scored = usable.withColumn("in_bucket", F.max("timestamp").over(inside)).join(carry.hint("merge"), ["symbol", "bucket"])
    newest_before = F.greatest("in_bucket", "carry_in")
    lateness = (F.unix_micros(newest_before) - F.unix_micros("timestamp")).cast("double") / 1e6
    return scored.filter(newest_before > F.col("timestamp")).select(
        "file_name", "line_no", "symbol", "timestamp", "received_at", lateness.alias("lateness_seconds")
    )


def redeliveries(record_lines: DataFrame) -> DataFrame:
    """Record lines delivered more than once (exact text), with copy counts and first and last files."""
    arrival = F.struct("received_at", "file_name", "line_no")
    return (
        record_lines.groupBy("line")
        .agg(
            F.count("*").alias("n_copies"),
            F.min_by("file_name", arrival).alias("first_file"),
            F.max_by("file_name", arrival).alias("last_file"),
        )
        .filter(F.col("n_copies") > 1)
    )


def file_audit(classified: DataFrame) -> DataFrame:
    """Per landing file: line counts by outcome, newest record time and the file's own bookmark."""
    is_state = F.col("message_type") == "STATE"
    audit = classified.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("kind") == "record").alias("n_records"),
        F.count_if(F.col("kind") == "reject").alias("n_rejects"),
        F.max(F.when(F.col("kind") == "record", F.col("timestamp"))).alias("max_timestamp"),
        F.max_by(F.col("bookmark"), F.when(is_state, F.col("line_no"))).alias("bookmark"),
    )
    behind = F.coalesce(F.col("bookmark").isNotNull() & (F.col("max_timestamp") > F.col("bookmark")), F.lit(False))
    return audit.select(
        "file_name",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_records").cast("bigint").alias("n_records"),
        F.col("n_rejects").cast("bigint").alias("n_rejects"),
        "max_timestamp",
        "bookmark",
        behind.alias("behind"),
    )


def distinct_symbols_per_day(records: DataFrame) -> DataFrame:
    """Distinct symbols and record lines per UTC day.

    The (day, symbol) key space is bounded by days times the universe, so the
    count is exact at the cost of one small map-side-combined aggregate.
    """
    per_pair = usable_records(records).groupBy(utc_date("timestamp").alias("day"), "symbol").agg(F.count("*").alias("n"))
    return per_pair.groupBy("day").agg(F.count("*").cast("bigint").alias("n_symbols"), F.sum("n").cast("bigint").alias("n_records"))


def daily_summary(records: DataFrame) -> DataFrame:
    """Per symbol and UTC day: open, high, low and close of feed prices and the distinct record count."""
    priced = usable_records(records).filter(F.col("ltp").isNotNull())
    distinct_records = priced.select(*QUOTE_COLUMNS).distinct()
    return summarize_days(distinct_records)


def summarize_days(distinct_records: DataFrame) -> DataFrame:
    """The daily summary of already-deduplicated priced records.

    open is the ltp at the earliest timestamp and close the ltp at the latest,
    ties taking the greatest ltp; all parts combine map-side.
    """
    agg = distinct_records.groupBy("symbol", utc_date("timestamp").alias("day")).agg(
        F.min(F.struct(F.col("timestamp"), (-F.col("ltp")).alias("neg"))).alias("_first"),
        F.max(F.struct("timestamp", "ltp")).alias("_last"),
        F.max("ltp").alias("high"),
        F.min("ltp").alias("low"),
        F.count("*").cast("bigint").alias("n_records"),
    )
    return agg.select(
        "symbol",
        "day",
        (-F.col("_first.neg")).cast("decimal(18,2)").alias("open"),
        "high",
        "low",
        F.col("_last.ltp").alias("close"),
        "n_records",
    )
