"""Cleaned inputs shared by the jobs, built lazily from one folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators import bars as bar_ops
from ridgeline.operators import quotes as quote_ops
from ridgeline.operators.universe import DEFAULT_AS_OF, accepted_universe
from ridgeline.session import prepare
from ridgeline.sources import feed as feed_src
from ridgeline.sources import tables
from ridgeline.sources.pages import extract_quotes


class Inputs:
    """The raw tables of one folder and the cleaned views every job starts from.

    Nothing is computed until a job asks for it; each property is a lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.spark = prepare(spark)
        self.root = root
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return tables.read_input(self.spark, self.root, name)

    @cached_property
    def universe(self) -> DataFrame:
        """The accepted constituents."""
        return accepted_universe(self.raw("constituents"), self.as_of)

    @cached_property
    def bars(self) -> DataFrame:
        """Clean bars: one per (symbol, trade_date) of accepted symbols."""
        return bar_ops.clean_bars(self.raw("daily_bars"), self.universe)

    @cached_property
    def page_quotes(self) -> DataFrame:
        """Price and 52-week high extracted from every saved page."""
        return extract_quotes(self.raw("quote_pages"))

    @cached_property
    def exchange_quotes(self) -> DataFrame:
        """Validated exchange snapshots of accepted symbols."""
        return quote_ops.exchange_quotes(self.raw("exchange_quotes"), self.universe)

    @cached_property
    def feed(self) -> DataFrame:
        """Every feed line, judged."""
        return feed_src.classify_lines(self.raw("quote_feed"))

    @cached_property
    def records(self) -> DataFrame:
        """Valid feed records, one per line, repeats included."""
        return feed_src.feed_records(self.feed)
