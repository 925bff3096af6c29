"""Scalar Column functions: keys, price parsing, gaps, scores and labels.

Prices stay exact ``decimal(18,2)``; comparisons against percentages are
cross-multiplied on decimals so that, for example, 20.20 against a high of
21.21 counts as exactly 5% away.  Ratios are computed in double precision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.schemas import PRICE

__all__ = [
    "VENDOR_SUFFIX",
    "vendor_symbol",
    "strip_vendor_suffix",
    "quote_url",
    "clean_text",
    "parse_price",
    "range_high",
    "gap",
    "gap_pct",
    "within_pct",
    "in_price_band",
    "naive_momentum",
    "ratio",
    "log_return",
    "to_money",
    "signal_key",
    "signal_label",
    "utc_date",
    "on_utc_day",
    "as_date",
    "iso_utc",
    "record_json",
]

# The vendor files bars under the exchange symbol followed by this suffix.
VENDOR_SUFFIX = ".NS"
# Quote pages lie under this address, followed by the vendor's key.
QUOTE_PAGES = "https://finance.yahoo.com/quote/"

# Numbers as they appear on quote pages once commas are removed: at most two decimal places.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def vendor_symbol(symbol, suffix: str = VENDOR_SUFFIX) -> Column:
    """The key a vendor files a symbol under: the symbol followed by the suffix, unescaped."""
    return F.concat(_c(symbol), F.lit(suffix))


def strip_vendor_suffix(ticker, suffix: str = VENDOR_SUFFIX) -> Column:
    """The exchange symbol of a vendor ticker: one trailing suffix removed, case kept."""
    t = _c(ticker)
    return F.when(t.endswith(suffix), t.substr(F.lit(1), F.length(t) - F.lit(len(suffix)))).otherwise(t)


def quote_url(symbol="symbol", base: str = QUOTE_PAGES) -> Column:
    """The address of a symbol's quote page, unescaped."""
    return F.concat(F.lit(base), vendor_symbol(symbol))


def clean_text(col) -> Column:
    """Text with surrounding white space removed; empty text becomes NULL."""
    trimmed = F.regexp_replace(_c(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def parse_price(text) -> Column:
    """Price text to an exact decimal: drop every comma, trim, read at most two places.

    Western (131,072.01) and Indian (1,31,072.01) grouping give the same value;
    anything else (for example ``N/A``) gives NULL.
    """
    stripped = F.regexp_replace(F.regexp_replace(_c(text), ",", ""), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(stripped.rlike(_NUMBER_PATTERN), to_money(stripped))


def range_high(text) -> Column:
    """The high of a ``LOW - HIGH`` range text: the part after the first dash, parsed; NULL without a dash."""
    t = _c(text)
    pos = F.instr(t, "-")
    return F.when(pos > 0, parse_price(F.substring(t, pos + 1, 1 << 30)))


def gap(ltp="ltp", high="yearlyhigh") -> Column:
    """Distance below the high in currency, exact."""
    return _c(high) - _c(ltp)


def gap_pct(ltp="ltp", high="yearlyhigh") -> Column:
    """Distance below the high as a percentage of the price, in double precision."""
    return ratio(gap(ltp, high) * 100, ltp)


def within_pct(ltp="ltp", high="yearlyhigh", pct: float = 5, base: str = "ltp", inclusive: bool = True) -> Column:
    """Gap within ``pct`` percent of the price (``base='ltp'``) or of the high (``base='high'``).

    Cross-multiplied on exact decimals: ``gap * 100 <= pct * base``.
    """
    ref = _c(ltp) if base == "ltp" else _c(high)
    lhs = gap(ltp, high) * F.lit(100)
    rhs = F.lit(pct).cast("decimal(10,4)") * ref
    return lhs <= rhs if inclusive else lhs < rhs


def in_price_band(ltp="ltp", low: float = 20, high: float = 50000) -> Column:
    """Strictly inside the price band; a NULL price is outside."""
    p = _c(ltp)
    return p.isNotNull() & (p > F.lit(low)) & (p < F.lit(high))


def ratio(num, den) -> Column:
    """num / den in double precision; NULL when either is NULL or den is 0."""
    d = _c(den).cast("double")
    return F.when(d != 0, _c(num).cast("double") / d)


def naive_momentum(day_high="day_high", low52="yearlylow") -> Column:
    """(day_high - low52) / low52: the coded naive momentum, NULL on a NULL input or a zero low."""
    return ratio(_c(day_high) - _c(low52), low52)


def log_return(close, prev_close) -> Column:
    """ln(close / previous close); NULL when either is NULL or not positive."""
    c = _c(close).cast("double")
    p = _c(prev_close).cast("double")
    return F.when((p > 0) & (c > 0), F.log(c / p))


def to_money(x) -> Column:
    """A number or its text as an exact amount; NULL if it is none or does not fit."""
    return _c(x).try_cast(PRICE)


def signal_key(symbol="symbol", date="updatedat") -> Column:
    """The text key of a signal row: symbol followed by its ISO date."""
    return F.concat(_c(symbol), _c(date).cast("string"))


def signal_label(company="company", symbol="symbol", side="buyorsell") -> Column:
    """Report line ``company - (symbol) - (side)``; a NULL company gives an empty company part."""
    return F.concat(F.coalesce(_c(company), F.lit("")), F.lit(" - ("), _c(symbol), F.lit(") - ("), _c(side), F.lit(")"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def as_date(value) -> dt.date | None:
    """A date parameter given as a date, a datetime or ISO text."""
    if value is None or type(value) is dt.date:
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def on_utc_day(ts, day) -> Column:
    """Instants falling on the UTC calendar date ``day``, as a range the Parquet scan can push down."""
    day = as_date(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (_c(ts) >= F.lit(start)) & (_c(ts) < F.lit(start + dt.timedelta(days=1)))


def on_utc_days(ts, days) -> Column:
    """Instants falling on one of the UTC calendar dates ``days``; the scan gets the range that they span."""
    if not days:
        return F.lit(False)
    start, end = (dt.datetime.combine(as_date(d), dt.time(), dt.timezone.utc) for d in (min(days), max(days)))
    return (_c(ts) >= F.lit(start)) & (_c(ts) < F.lit(end + dt.timedelta(days=1))) & utc_date(ts).isin(list(days))


def iso_utc(ts) -> Column:
    """ISO-8601 UTC text of an instant with microseconds, for example 2024-07-06T03:50:10.000000Z."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def record_json(stream: str, *fields: str) -> Column:
    """A record message of ``stream`` with the given fields, as one JSON text."""
    return F.to_json(
        F.struct(
            F.lit("RECORD").alias("type"),
            F.lit(stream).alias("stream"),
            F.struct(*[F.col(f) for f in fields]).alias("record"),
        ),
        {"ignoreNullFields": "false"},
    )


def saturdays(first, last) -> Column:
    """Every seventh day from ``first`` to ``last``; NULL, which explodes to no row, if ``last`` comes before."""
    return F.when(_c(first) <= _c(last), F.sequence(first, last, F.expr("interval 7 days")))
