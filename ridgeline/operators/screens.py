"""Screens: price band, near-high filters, gap ranking and top-k lists.

A ranking is always per date: the window partitions by the date column, so
one task ranks one date's universe and many dates rank in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.functions.columns import gap, in_price_band, within_pct

# Defaults of the weekly near-high screen.
PRICE_LOW, PRICE_HIGH = 20, 50000
NEAR_PCT = 5
LIST_SIZE = 20


def price_band(quotes: DataFrame, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> DataFrame:
    """Rows with ``low < ltp < high``; NULL prices drop out."""
    return quotes.filter(in_price_band("ltp", low, high))


def below_high(quotes: DataFrame, strict: bool = True) -> DataFrame:
    """Rows with a known high and a positive gap (``strict``) or a non-negative one."""
    g = gap()
    return quotes.filter(F.col("yearlyhigh").isNotNull() & ((g > 0) if strict else (g >= 0)))


def near_high(quotes: DataFrame, pct: float = NEAR_PCT, base: str = "ltp", inclusive: bool = True) -> DataFrame:
    """Rows whose gap is within ``pct`` percent of the price or of the high, exactly on decimals."""
    return quotes.filter(within_pct("ltp", "yearlyhigh", pct, base, inclusive))


def gap_candidates(quotes: DataFrame, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> DataFrame:
    """Rankable rows: both prices known, inside the band and strictly below the high."""
    return below_high(price_band(quotes, low, high))


def rank_by_gap(candidates: DataFrame, date_col: str = "updatedat") -> DataFrame:
    """Rank of the currency gap, ascending, per date; ties share a rank and leave holes."""
    w = Window.partitionBy(date_col).orderBy(gap())
    return candidates.withColumn("diff_rank", F.rank().over(w).cast("bigint"))


def rankings(quotes: DataFrame, date_col: str = "updatedat") -> DataFrame:
    """Gap ranking of every date's candidates, in the stored ranking shape."""
    ranked = rank_by_gap(gap_candidates(quotes), date_col)
    return ranked.select("symbol", "company", "ltp", "yearlyhigh", F.col(date_col).alias("updatedat"), "diff_rank")


def listed_per_date(ranked: DataFrame, n: int = LIST_SIZE, pct: float = NEAR_PCT, date_col: str = "updatedat") -> DataFrame:
    """Per date, the first ``n`` near-high rows by rank then symbol; ranks are not renumbered.

    Adds ``pos``, the row's place in its date's list.  Spark plans the
    ``row_number() <= n`` filter as a per-partition group limit.
    """
    w = Window.partitionBy(date_col).orderBy("diff_rank", "symbol")
    return near_high(ranked, pct).withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)


def tag_signal(df: DataFrame, side: str) -> DataFrame:
    """The signal columns with the constant side ``buy`` or ``sell``."""
    return df.select("symbol", "company", "ltp", "yearlyhigh", "updatedat", "diff_rank", F.lit(side).alias("buyorsell"))


def near_high_screen(quotes: DataFrame, n: int = LIST_SIZE, pct: float = NEAR_PCT) -> DataFrame:
    """The first weekly buy list of one date's quotes: the ``n`` smallest gaps within ``pct`` of price."""
    listed = listed_per_date(rankings(quotes), n, pct)
    return tag_signal(listed, "buy")


def near_high_breadth(quotes: DataFrame, keys: list[str], pct: float = NEAR_PCT) -> DataFrame:
    """Per group: quoted rows, rows that are gap candidates within ``pct`` of price, and their share.

    A plain grouped count that combines map-side, so a large group costs no
    more than a small one.  Groups without a quoted row are left out.
    """
    quoted = F.col("ltp").isNotNull() & F.col("yearlyhigh").isNotNull()
    near = quoted & in_price_band("ltp") & (gap() > 0) & within_pct(pct=pct)
    agg = quotes.groupBy(*keys).agg(F.count_if(quoted).alias("n_quoted"), F.count_if(near).alias("n_near"))
    return agg.filter("n_quoted > 0").select(
        *keys,
        F.col("n_quoted").cast("bigint").alias("n_quoted"),
        F.col("n_near").cast("bigint").alias("n_near"),
        (F.col("n_near").cast("double") / F.col("n_quoted").cast("double")).alias("share"),
    )


def top_by_score(scores: DataFrame, k: int, date_col: str = "as_of", score_col: str = "score", group_cols=()) -> DataFrame:
    """Per date (and group), the ``k`` highest non-NULL, non-NaN scores, ties by symbol; adds ``position``."""
    w = Window.partitionBy(date_col, *group_cols).orderBy(F.desc(score_col), F.asc("symbol"))
    valid = scores.filter(F.col(score_col).isNotNull() & ~F.isnan(score_col))
    return valid.withColumn("position", F.row_number().over(w).cast("bigint")).filter(F.col("position") <= k)


def equal_weights(picks: DataFrame, date_col: str = "as_of") -> DataFrame:
    """Long-only weight 1/n per date, n being the number picked that date."""
    return picks.withColumn("weight", 1.0 / F.count("*").over(Window.partitionBy(date_col)))
