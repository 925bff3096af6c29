"""Typed scans of the raw input tables.

Each input lives in a folder as ``<name>.parquet`` and is read under its
declared schema, so a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline import schemas

INPUT_SCHEMAS = {
    "constituents": schemas.CONSTITUENTS,
    "daily_bars": schemas.DAILY_BARS,
    "exchange_quotes": schemas.EXCHANGE_QUOTES,
    "quote_pages": schemas.QUOTE_PAGES,
    "quote_feed": schemas.QUOTE_FEED,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan input ``name`` from folder ``root`` under its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def read_constituents(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "constituents")


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "daily_bars")


def read_exchange_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "exchange_quotes")


def read_quote_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "quote_pages")


def read_quote_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "quote_feed")


def read_constituents_csv(spark: SparkSession, path: str) -> DataFrame:
    """The constituent list as delivered in CSV: UTF-8, comma, double quotes, header row.

    Columns are taken by position under the declared five-column schema.
    """
    return (
        spark.read.schema(schemas.CONSTITUENTS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
