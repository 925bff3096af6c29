"""The constituent list: cleaning, validation and the accepted universe."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.columns import clean_text
from ridgeline.operators.quality import LENGTH_LIMITS

COLUMNS = ("company", "industry", "symbol", "series", "isin")

DEFAULT_AS_OF = dt.date(2024, 12, 31)

# Checks a constituent row can fail, in the order they are reported.
ROW_CHECKS = ("not_null_symbol", "not_null_company", "length_symbol", "length_company", "length_industry", "unique_symbol")


def clean_constituents(raw: DataFrame) -> DataFrame:
    """Every field trimmed of surrounding white space, empty text as NULL, case kept."""
    return raw.select(*[clean_text(c).alias(c) for c in COLUMNS])


def judge_constituents(raw: DataFrame) -> DataFrame:
    """Distinct cleaned rows with ``failed``, the array of checks each row fails.

    A symbol that appears in more than one distinct row fails ``unique_symbol`` on
    all of its rows.  The uniqueness count is a window over the symbol, which
    shuffles on symbol once and keeps every row.
    """
    rows = clean_constituents(raw).distinct()
    n_versions = F.count("*").over(Window.partitionBy("symbol"))
    checks = [
        ("not_null_symbol", F.col("symbol").isNull()),
        ("not_null_company", F.col("company").isNull()),
        ("length_symbol", F.char_length("symbol") > LENGTH_LIMITS["symbol"]),
        ("length_company", F.char_length("company") > LENGTH_LIMITS["company"]),
        ("length_industry", F.char_length("industry") > LENGTH_LIMITS["industry"]),
        ("unique_symbol", F.col("symbol").isNotNull() & (F.col("_n") > 1)),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return rows.withColumn("_n", n_versions).withColumn("failed", failed).drop("_n")


def accepted_universe(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per accepted symbol with its five fields and the run date ``as_of``."""
    judged = judge_constituents(raw)
    return judged.filter(F.size("failed") == 0).select(*COLUMNS, F.lit(as_of).cast("date").alias("as_of"))


def rejected_constituents(raw: DataFrame) -> DataFrame:
    """Rejected rows with the first check they fail and the full list of failures."""
    judged = judge_constituents(raw)
    return judged.filter(F.size("failed") > 0).select(*COLUMNS, F.col("failed")[0].alias("reason"), "failed")


def universe_checks(universe: DataFrame) -> DataFrame:
    """Checks an accepted universe must pass before it replaces the stored one."""
    from ridgeline.operators.quality import check_lengths, check_not_null, check_unique

    dup = check_unique(universe, ["symbol"]).select(F.lit("unique_symbol").alias("check_name"), "symbol", "n_rows")
    nulls = check_not_null(universe, ["symbol", "company"]).select(
        F.concat(F.lit("not_null_"), F.col("column_name")).alias("check_name"), "symbol", F.lit(1).cast("bigint").alias("n_rows")
    )
    lengths = check_lengths(universe, {k: LENGTH_LIMITS[k] for k in ("company", "industry", "symbol")}).select(
        F.lit("length").alias("check_name"), "symbol", F.lit(1).cast("bigint").alias("n_rows")
    )
    return reduce(DataFrame.unionByName, [dup, nulls, lengths])
