"""The quote feed: newline-delimited JSON messages of one quote stream.

Each landing file holds a SCHEMA message, RECORD messages of stream
``momentum_stream`` and a closing STATE bookmark.  Lines are parsed once into
Spark's VARIANT type, which keeps the exact JSON type of every value, so the
closed five-field record schema is checked inside the JVM without inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.columns import iso_utc, record_json
from ridgeline.schemas import PRICE

STREAM = "momentum_stream"

# The record fields of the stream, in schema order, and the JSON type each must have.
RECORD_FIELDS = ("company", "timestamp", "symbol", "ltp", "yearlyhigh")
STRING_FIELDS = ("company", "timestamp", "symbol")
NUMBER_FIELDS = ("ltp", "yearlyhigh")

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("unparseable", "unknown_message", "extra_field", "wrong_type")

# An ISO-8601 date-time with seconds and an explicit offset or Z.
_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def line_columns() -> list[Column]:
    """What :func:`number_lines` needs of a text file scan whose lines end with a line feed."""
    meta = F.col("_metadata")
    return [
        F.col("value"),
        meta["file_path"].alias("file_path"),
        meta["file_name"].alias("file_name"),
        meta["file_block_start"].alias("split"),
        meta["file_modification_time"].alias("received_at"),
    ]


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines of text files as (file_name, line_no, received_at, line), counted from 1 in each file.

    A file may be read in many splits.  Rows of a split follow one another, so a line's
    number is its place in the split plus the lines of the file's earlier splits.
    """
    placed = lines.withColumn("id", F.monotonically_increasing_id())
    splits = placed.groupBy("file_path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return placed.join(splits, ["file_path", "split"]).select(
        "file_name",
        (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"),
        "received_at",
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files of any size as numbered lines; see :func:`number_lines`."""
    return number_lines(spark.read.option("lineSep", "\n").text(folder).select(*line_columns()))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def _iso_instant(text: Column) -> Column:
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp"))


def _field_value(name: str, dtype: str) -> Column:
    return F.expr(f"try_variant_get(try_element_at(_rec, '{name}'), '$', '{dtype}')")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Judge every feed line.

    Adds ``kind`` ('record', 'skip' for SCHEMA and STATE, or 'reject'), ``reason``
    for rejects, the typed record fields, ``bookmark`` for STATE messages and
    ``message_type``.  Each line is parsed once; the record object becomes one
    ``map<string, variant>`` whose keys give the extra-field test and whose
    values give the JSON type of each field.  The work is done in stacked
    projections so that no expensive expression is evaluated twice per line.
    """
    cols = list(lines.columns)
    # Each parse sits behind a one-row explode (a Generate), which later filters
    # on the derived columns cannot be pushed below; without it a filter such
    # as kind = 'record' would be inlined down to the scan and parse every
    # line once per referenced field.
    parsed = lines.select(*cols, F.explode(F.array(F.expr("try_parse_json(line)"))).alias("_v"))
    parts = parsed.select(
        *cols,
        (F.col("_v").isNotNull() & F.col("line").rlike(r"^\s*\{")).alias("_obj"),
        F.expr("try_variant_get(_v, '$.type', 'string')").alias("_type"),
        F.expr("try_variant_get(_v, '$.stream', 'string')").alias("_stream"),
        F.expr(f"try_variant_get(_v, '$.value.bookmarks.{STREAM}.timestamp', 'string')").alias("_bm"),
        F.explode(F.array(F.expr("try_variant_get(_v, '$.record', 'map<string,variant>')"))).alias("_rec"),
    )
    typed = parts.select(
        *cols,
        "_obj",
        "_type",
        "_stream",
        F.col("_rec").isNotNull().alias("_rec_ok"),
        (F.size(F.array_except(F.map_keys("_rec"), F.array(*[F.lit(f) for f in RECORD_FIELDS]))) > 0).alias("_extra"),
        *[F.expr(f"schema_of_variant(try_element_at(_rec, '{f}'))").alias(f"_t_{f}") for f in RECORD_FIELDS],
        _field_value("timestamp", "string").alias("_ts_text"),
        _field_value("company", "string").alias("company"),
        _field_value("symbol", "string").alias("symbol"),
        _field_value("ltp", PRICE.simpleString()).alias("ltp"),
        _field_value("yearlyhigh", PRICE.simpleString()).alias("yearlyhigh"),
        _iso_instant(F.col("_bm")).alias("_bookmark"),
    )
    stamped = typed.withColumn("timestamp", _iso_instant(F.col("_ts_text")))
    wrong = F.lit(False)
    for f in STRING_FIELDS:
        t = F.col(f"_t_{f}")
        wrong = wrong | (t.isNotNull() & (t != "VOID") & (t != "STRING"))
    for f in NUMBER_FIELDS:
        t = F.col(f"_t_{f}")
        wrong = wrong | (t.isNotNull() & (t != "VOID") & ~_is_number(t))
    wrong = wrong | ((F.col("_t_timestamp") == "STRING") & F.col("timestamp").isNull())
    obj = F.col("_obj")
    mtype = F.col("_type")
    is_skip = obj & mtype.isin("SCHEMA", "STATE")
    well_formed = obj & (mtype == "RECORD") & (F.col("_stream") == STREAM) & F.col("_rec_ok")
    reason = (
        F.when(~obj, F.lit("unparseable"))
        .when(F.coalesce(is_skip, F.lit(False)), F.lit(None))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit("unknown_message"))
        .when(F.col("_extra"), F.lit("extra_field"))
        .when(wrong, F.lit("wrong_type"))
    )
    kind = F.when(F.coalesce(is_skip, F.lit(False)), F.lit("skip")).when(reason.isNull(), F.lit("record")).otherwise(F.lit("reject"))
    # One more one-row explode keeps filters on the verdict above it, so each line is judged once.
    verdict = F.struct(
        kind.alias("kind"),
        reason.alias("reason"),
        "timestamp",
        "company",
        "symbol",
        "ltp",
        "yearlyhigh",
        F.when(obj & (mtype == "STATE"), F.col("_bookmark")).alias("bookmark"),
        F.when(obj, mtype).alias("message_type"),
    )
    return stamped.select(*cols, F.explode(F.array(verdict)).alias("_judged")).select(*cols, "_judged.*")


RECORD_COLUMNS = ("file_name", "line_no", "received_at", "timestamp", "company", "symbol", "ltp", "yearlyhigh")
REJECT_COLUMNS = ("file_name", "line_no", "reason", "line")


def feed_records(classified: DataFrame) -> DataFrame:
    """Valid record lines, one row per line, repeats included."""
    return classified.filter(F.col("kind") == "record").select(*RECORD_COLUMNS)


def feed_rejects(classified: DataFrame) -> DataFrame:
    """Lines set aside, with the first reason that applies."""
    return classified.filter(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def record_lines(records: DataFrame) -> DataFrame:
    """Serialize quote records as RECORD messages of the stream, one JSON text per row.

    Timestamps are written as ISO-8601 UTC text and prices as JSON numbers, so
    the lines load back through :func:`classify_lines` unchanged.
    """
    shaped = records.select(
        F.col("company"),
        iso_utc("timestamp").alias("timestamp"),
        F.col("symbol"),
        F.col("ltp"),
        F.col("yearlyhigh"),
    )
    return shaped.select(record_json(STREAM, *RECORD_FIELDS).alias("value"))
