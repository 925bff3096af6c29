"""Declared schemas of every input and stored table.  Nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONSTITUENTS = _struct(
    ("company", StringType()),
    ("industry", StringType()),
    ("symbol", StringType()),
    ("series", StringType()),
    ("isin", StringType()),
)

DAILY_BARS = _struct(
    ("ticker", StringType()),
    ("trade_date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
)

EXCHANGE_QUOTES = _struct(
    ("symbol", StringType()),
    ("quote_date", DateType()),
    ("ltp", PRICE),
    ("day_high", PRICE),
    ("yearlyhigh", PRICE),
    ("yearlylow", PRICE),
)

QUOTE_PAGES = _struct(
    ("page_id", LongType()),
    ("symbol", StringType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

QUOTE_FEED = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)

UNIVERSE = _struct(
    ("company", StringType()),
    ("industry", StringType()),
    ("symbol", StringType()),
    ("series", StringType()),
    ("isin", StringType()),
    ("as_of", DateType()),
)

CLEAN_BARS = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
)

PAGE_QUOTES = _struct(
    ("page_id", LongType()),
    ("symbol", StringType()),
    ("fetched_at", TimestampType()),
    ("ltp", PRICE),
    ("yearlyhigh", PRICE),
    ("error", BooleanType()),
)

QUOTES = _struct(
    ("company", StringType()),
    ("industry", StringType()),
    ("symbol", StringType()),
    ("ltp", PRICE),
    ("yearlyhigh", PRICE),
    ("updatedat", DateType()),
)

FILLED_QUOTES = StructType(QUOTES.fields + [StructField("source", StringType(), True)])

RANKINGS = _struct(
    ("symbol", StringType()),
    ("company", StringType()),
    ("ltp", PRICE),
    ("yearlyhigh", PRICE),
    ("updatedat", DateType()),
    ("diff_rank", LongType()),
)

SIGNALS = StructType(RANKINGS.fields + [StructField("buyorsell", StringType(), True)])

SIGNAL_HISTORY = StructType(
    SIGNALS.fields + [StructField("valid_from", DateType(), True), StructField("valid_to", DateType(), True)]
)

PORTFOLIO = _struct(
    ("company", StringType()),
    ("symbol", StringType()),
    ("ltp", PRICE),
    ("buyorsell", StringType()),
    ("updatedat", DateType()),
)

FEED_RECORDS = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("received_at", TimestampType()),
    ("timestamp", TimestampType()),
    ("company", StringType()),
    ("symbol", StringType()),
    ("ltp", PRICE),
    ("yearlyhigh", PRICE),
)

FEED_REJECTS = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("reason", StringType()),
    ("line", StringType()),
)

LATEST_QUOTES = _struct(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("company", StringType()),
    ("ltp", PRICE),
    ("yearlyhigh", PRICE),
)

WEIGHTS = _struct(
    ("as_of", DateType()),
    ("symbol", StringType()),
    ("score", DoubleType()),
    ("weight", DoubleType()),
)
