"""Data-quality checks.  Each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column length limits of the stored tables, in characters.
LENGTH_LIMITS = {"company": 200, "industry": 100, "symbol": 20, "buyorsell": 5}

# The two accepted sides of a signal.
SIDES = ("buy", "sell")


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys that occur in more than one row, with their row count."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.filter(not_null).groupBy(*keys).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (column, offending row): rows where a listed column is NULL."""
    parts = [df.filter(F.col(c).isNull()).withColumn("column_name", F.lit(c)) for c in cols]
    return reduce(DataFrame.unionByName, parts)


def check_accepted(df: DataFrame, col: str, values=SIDES) -> DataFrame:
    """Rows whose value is not NULL and not one of ``values`` (case matters); NULL is left to not-null."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_lengths(df: DataFrame, limits: dict | None = None) -> DataFrame:
    """One row per (column, offending row): text longer than its column allows."""
    limits = limits or LENGTH_LIMITS
    parts = [
        df.filter(F.char_length(F.col(c)) > limit).withColumn("column_name", F.lit(c))
        for c, limit in limits.items()
        if c in df.columns
    ]
    return reduce(DataFrame.unionByName, parts)


def count_breaches(report: DataFrame) -> int:
    """Number of offending rows in a check report (one small aggregate)."""
    return report.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n")).first()["n"]
