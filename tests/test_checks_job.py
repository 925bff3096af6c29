"""The data assertions job on a made-up constituent list with one fault of each kind."""

from ridgeline import schemas
from ridgeline.plans import weekly


def test_each_fault_is_reported_once(spark, tmp_path):
    rows = [
        ("Fine Ltd", "Banking", "FINE", "EQ", "X1"),
        ("Old Name", "Banking", "TWICE", "EQ", "X2"),
        ("New Name", "Banking", "TWICE", "EQ", "X2"),
        (None, "Banking", "NONAME", "EQ", "X3"),
        ("No Symbol", "Banking", None, "EQ", "X4"),
        ("Long", "Banking", "L" * 21, "EQ", "X5"),
    ]
    spark.createDataFrame(rows, schemas.CONSTITUENTS).write.parquet(f"{tmp_path}/constituents.parquet")
    spark.createDataFrame([], schemas.QUOTE_PAGES).write.parquet(f"{tmp_path}/quote_pages.parquet")
    found = weekly.data_quality_checks(spark, str(tmp_path)).collect()
    assert {(r.check_name, r.table_name, r.column_name, r.symbol) for r in found} == {
        ("unique_symbol", "constituents", "symbol", "TWICE"),
        ("not_null_company", "constituents", "company", "NONAME"),
        ("not_null_symbol", "constituents", "symbol", None),
        ("length", "constituents", "symbol", "L" * 21),
    }
    assert weekly.weekly_signal_run(spark, str(tmp_path)).count() == 0
    assert weekly.signal_snapshot(spark, str(tmp_path)).count() == 0
