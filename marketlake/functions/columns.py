"""Column functions shared by every model.

All of them return a ``Column`` and stay inside Spark's generated code; none
is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time text format of every source file.
SOURCE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text written for a NULL part of a hashed key.
NULL_KEY_TOKEN = "~null~"
# Separator between the parts of a hashed key or an address.
KEY_SEPARATOR = "|"

MONEY = "decimal(12,2)"
WIDE_MONEY = "decimal(22,2)"
# Counts are cast to this before dividing, so a rate is rounded once from the exact quotient.
COUNT_DECIMAL = "decimal(20,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of source text: files carry spaces and tabs.
WHITESPACE = " \t\r\n"


def strip(c) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Strip the text; blank becomes NULL."""
    t = strip(c)
    return F.when(t != "", t)


def to_timestamp(c, fmt: str = SOURCE_TIME_FORMAT) -> Column:
    """Trimmed source text as a zone-less timestamp; blank is NULL, garbage fails."""
    return F.to_timestamp_ntz(blank_to_null(c), F.lit(fmt))


def to_money(c) -> Column:
    """Trimmed text as a 2-place decimal, rounded half up; blank is NULL."""
    return blank_to_null(c).cast(MONEY)


def to_int(c) -> Column:
    """Trimmed text read as a decimal and rounded half up ('2.5' gives 3)."""
    return blank_to_null(c).cast("decimal(38,0)").cast("int")


def to_decimal(c, precision: int = 38, scale: int = 18) -> Column:
    """Trimmed text as an exact decimal."""
    return blank_to_null(c).cast(f"decimal({precision},{scale})")


def surrogate_key(*cols) -> Column:
    """MD5 hex of the parts as text joined by '|', a NULL part written '~null~'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def pad_zip(c) -> Column:
    """Zip prefix trimmed, left-padded with zeros to five and cut to five."""
    return F.lpad(strip(c), 5, "0")


def normalize_city(c) -> Column:
    return F.lower(strip(c))


def normalize_state(c) -> Column:
    return F.upper(strip(c))


def address_hash(zip_col, city_col, state_col) -> Column:
    """Zip, city and state joined by '|'; NULL if any part is NULL."""
    return F.concat(_col(zip_col), F.lit(KEY_SEPARATOR), _col(city_col), F.lit(KEY_SEPARATOR), _col(state_col))


def date_key(c) -> Column:
    """Integer yyyymmdd of a date or timestamp; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c) -> Column:
    return F.trunc(_col(c).cast("date"), "month")


def ratio(num, den, scale: int) -> Column:
    """num / den rounded half up to ``scale`` places from the exact quotient.

    NULL when the denominator is 0 or NULL.
    """
    n = _col(num).cast(COUNT_DECIMAL)
    d = _col(den).cast(COUNT_DECIMAL)
    return F.when(d != 0, F.round(n / d, scale))


def decimal_ratio(num, den, scale: int) -> Column:
    """Decimal num over decimal den, rounded half up once; NULL when den is 0 or NULL."""
    n = _col(num)
    d = _col(den)
    return F.when(d != 0, F.round(n.cast(WIDE_MONEY) / d.cast(WIDE_MONEY), scale))
