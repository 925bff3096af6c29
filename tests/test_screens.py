"""Screen boundaries: strict price band, at/above the high, exact 5% test, ranks with holes."""

import datetime as dt
from decimal import Decimal as D

from ridgeline import schemas
from ridgeline.operators import screens

DAY = dt.date(2024, 12, 28)

CASES = [
    ("LOW", "20.00", "20.50"),
    ("HIGH", "50000.00", "50001.00"),
    ("ATH", "100.00", "100.00"),
    ("OVER", "101.00", "100.00"),
    ("NOQ", None, None),
    ("M&X", "500.00", "501.00"),
    ("TIE", "100.00", "101.00"),
    ("EDGE", "20.20", "21.21"),
    ("FAR", "25.00", "27.00"),
    ("BASE", "100.00", "105.20"),
    ("BIG", "40000.00", "40040.00"),
]


def _quotes(spark):
    rows = [(f"Co {s}", "Ind", s, D(p) if p else None, D(h) if h else None, DAY) for s, p, h in CASES]
    return spark.createDataFrame(rows, schemas.QUOTES)


def test_ranks_and_list(spark):
    ranked = {r.symbol: r.diff_rank for r in screens.rankings(_quotes(spark)).collect()}
    assert ranked == {"M&X": 1, "TIE": 1, "EDGE": 3, "FAR": 4, "BASE": 5, "BIG": 6}
    listed = [(r.symbol, r.diff_rank, r.buyorsell) for r in screens.near_high_screen(_quotes(spark)).orderBy("diff_rank", "symbol").collect()]
    assert listed == [("M&X", 1, "buy"), ("TIE", 1, "buy"), ("EDGE", 3, "buy"), ("BIG", 6, "buy")]


def test_list_size_cut(spark):
    listed = [r.symbol for r in screens.near_high_screen(_quotes(spark), n=2).collect()]
    assert sorted(listed) == ["M&X", "TIE"]


def test_high_based_strict_test(spark):
    base = screens.near_high(_quotes(spark).filter("symbol = 'BASE'"), pct=5, base="high", inclusive=False)
    assert base.count() == 1
    assert screens.near_high(_quotes(spark).filter("symbol = 'BASE'"), pct=5).count() == 0
