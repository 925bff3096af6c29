"""ridgeline: a Spark-native stock screening and portfolio-list engine.

It reads an index constituent list, vendor daily bars, exchange quote
snapshots, saved quote web pages and a JSON quote feed, and turns them into
near-high rankings, weekly buy/sell signal tables, momentum portfolios and
data-quality reports.  Every operator is a DataFrame -> DataFrame function
that works on all symbols and all dates at once.
"""

__version__ = "0.1.0"
