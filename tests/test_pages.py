"""Quote page extraction on hand-built pages that are not valid XML."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from ridgeline import schemas
from ridgeline.session import prepare
from ridgeline.sources.pages import extract_quotes, page_texts


def page(price, range_text, header=True, summary=True):
    head = (
        '<div id="quote-header-info"><div><h1>Made-up Co</h1></div><div>NSE<br></div>'
        f"<div><div><div><span>{price}</span><span>+0.00</span></div></div><div>At close</div></div></div>"
    )
    rows = "".join(f"<tr><td>r{i}</td><td>{i}</td></tr>" for i in range(1, 6))
    summ = f'<div id="quote-summary"><div><table><tbody>{rows}<tr><td>52 Week Range</td><td>{range_text}</td></tr></tbody></table></div></div>'
    return (
        "<!DOCTYPE html><html><head><meta charset='utf-8'></head><body><div id='nav'>Home<br>News&nbsp;&amp;&nbsp;Views</div>"
        + (head if header else "")
        + (summ if summary else "")
        + "<p>unclosed paragraph<br></body></html>"
    )


CASES = [
    (1, page("1,234.55", "900.00 - 1,300.10"), "1234.55", "1300.10", False),
    (2, page("1,31,072.01", "99,000.00 - 1,40,000.00"), "131072.01", "140000.00", False),
    (3, page("N/A", "10.00 - 30.00"), None, None, True),
    (4, page("25.00", "30.00"), None, None, True),
    (5, page("25.00", "30.00", header=False, summary=False), None, None, True),
    (6, page(" <b>1,000</b>.50 ", "1.00 -  2,000.5"), "1000.50", "2000.50", False),
    (7, page("12.345", "1 - 2"), None, None, True),
]


def test_page_texts_read_all_text():
    assert page_texts(page(" <b>1,000</b>.50 ", "1 - 2")) == [" 1,000.50 ", "1 - 2"]
    assert page_texts(page("x", "y", header=False)) == [None, "y"]


def test_extract_quotes(spark):
    rows = [(pid, "SYM", dt.datetime(2024, 7, 6, 4, 0), html) for pid, html, *_ in CASES]
    got = {r.page_id: r for r in extract_quotes(spark.createDataFrame(rows, schemas.QUOTE_PAGES)).collect()}
    for pid, _, ltp, high, error in CASES:
        r = got[pid]
        assert r.error is error, pid
        assert (str(r.ltp) if r.ltp is not None else None) == ltp, pid
        assert (str(r.yearlyhigh) if r.yearlyhigh is not None else None) == high, pid


def test_end_tags_may_be_left_out():
    html = page("10.00", "5.00 - 20.00").replace("</td>", "").replace("</tr>", "").replace("<h1>", "<p>").replace("</h1>", "")
    assert page_texts(html) == ["10.00", "5.00 - 20.00"]


def test_nested_tables_keep_their_cells():
    inner = "<table><tr><td>5.00<td> - 20.00</table>"
    assert page_texts(page("10.00", inner)) == ["10.00", "5.00 - 20.00"]


def test_large_pages_reach_python_in_small_batches(spark):
    pages = prepare(spark).range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("html"))
    sizes = pages.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n bigint").collect()
    assert sum(r.n for r in sizes) == 40 and max(r.n for r in sizes) <= 5
