"""Column expressions used throughout the library.

Everything here is a pure ``Column -> Column`` builder over built-in Spark
functions, so it runs JVM-side inside whole-stage code generation and does
not depend on the session time zone: calendar arithmetic is done on epoch
milliseconds and converted with zone-free functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value the API uses for "no reading".
MISSING_SENTINEL = 99999

MS_PER_SLOT = 15 * 60 * 1000
MS_PER_HOUR = 60 * 60 * 1000
MS_PER_DAY = 24 * MS_PER_HOUR
SLOTS_PER_DAY = MS_PER_DAY // MS_PER_SLOT


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, n: int) -> Column:
    """Integer division rounding toward negative infinity (bigint result)."""
    c = col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def floor_to(c: str | Column, n: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``n`` ms."""
    c = col(c)
    return c - F.pmod(c, F.lit(n))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar day of epoch milliseconds, as a ``date``."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def utc_hour_start(ms: str | Column) -> Column:
    """Epoch milliseconds floored to the UTC hour, as a ``timestamp``."""
    return F.timestamp_millis(floor_to(ms, MS_PER_HOUR))


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to ``timestamp``, keeping the milliseconds."""
    return F.timestamp_millis(col(ms))


def is_missing(value: str | Column, sentinel: int = MISSING_SENTINEL) -> Column:
    """True only for the sentinel; NULL readings are *not* missing."""
    return F.coalesce(col(value) == F.lit(sentinel), F.lit(False))


def is_valid_reading(value: str | Column, sentinel: int = MISSING_SENTINEL) -> Column:
    """A usable reading: present and not the sentinel."""
    v = col(value)
    return v.isNotNull() & (v != F.lit(sentinel))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    d = col(denominator).cast("double")
    return F.when(d != 0, col(numerator).cast("double") / d)


def split_attributes(c: str | Column) -> Column:
    """Split a comma-separated flag string on every comma.

    Empty tokens are kept and nothing is trimmed: ``",,HT"`` gives
    ``["", "", "HT"]``, ``""`` gives ``[""]`` and NULL stays NULL.
    """
    return F.split(col(c).cast("string"), ",", -1)


# ISO-8601 subset accepted for observation times: a date, optionally a time of
# day (minutes, seconds, fraction), and after a time optionally 'Z' or +HH:MM.
ISO_DATETIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def _digits(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def iso_to_millis(c: str | Column) -> Column:
    """Parse an ISO-8601 text to UTC epoch milliseconds.

    Accepts ``yyyy-MM-dd`` optionally followed by ``THH:mm``, ``THH:mm:ss`` or
    ``THH:mm:ss.fff...`` and then optionally ``Z`` or ``+HH:MM``/``-HH:MM``.
    A zoneless time is UTC and a bare date is midnight. Sub-millisecond digits
    are floored toward the past. Impossible calendar dates or times (year 0
    included), other layouts, surrounding white space and NULL all give NULL.

    One regular-expression match validates the layout; the fields then sit
    at fixed positions (the zone, if any, is the last six characters or a
    final ``Z``), so they are cut out with substrings. Everything after the
    match is integer arithmetic, independent of the session time zone.
    """
    s = col(c).cast("string")
    matched = s.rlike(ISO_DATETIME_PATTERN)
    n = F.length(s)
    has_time = n >= 16
    has_seconds = has_time & (F.substring(s, 17, 1) == ":")
    y = _digits(s, 1, 4)
    mo = _digits(s, 6, 2)
    d = _digits(s, 9, 2)
    hh = F.when(has_time, _digits(s, 12, 2)).otherwise(F.lit(0))
    mi = F.when(has_time, _digits(s, 15, 2)).otherwise(F.lit(0))
    ss = F.when(has_seconds, _digits(s, 18, 2)).otherwise(F.lit(0))
    frac = F.when(has_seconds & (F.substring(s, 20, 1) == "."), F.regexp_extract(s, r"\.(\d+)", 1)).otherwise(F.lit(""))
    frac_ms = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 3), 3, "0").try_cast("int"))
    tail = F.substring(s, -6, 6)
    has_offset = has_time & F.substring(tail, 1, 1).isin("+", "-")
    zone_sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    zh = F.when(has_offset, F.substring(tail, 2, 2).try_cast("int")).otherwise(F.lit(0))
    zm = F.when(has_offset, F.substring(tail, 5, 2).try_cast("int")).otherwise(F.lit(0))

    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(mo == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(mo.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    valid = (
        matched
        & (y >= 1)
        & mo.between(1, 12)
        & d.between(1, month_days)
        & hh.between(0, 23)
        & mi.between(0, 59)
        & ss.between(0, 59)
        & zh.between(0, 23)
        & zm.between(0, 59)
    )
    epoch_day = F.unix_date(F.make_date(y, mo, d)).cast("long")
    local_ms = (
        epoch_day * F.lit(MS_PER_DAY)
        + hh.cast("long") * F.lit(3_600_000)
        + mi.cast("long") * F.lit(60_000)
        + ss.cast("long") * F.lit(1000)
        + frac_ms.cast("long")
    )
    offset_ms = zone_sign * (zh.cast("long") * F.lit(3_600_000) + zm.cast("long") * F.lit(60_000))
    return F.when(valid, local_ms - offset_ms)


def canonical_path(c: str | Column) -> Column:
    """Normalise a file URI so ``file:///x``, ``file:/x`` and ``/x`` compare equal.

    The result has the form ``file:/x``. Paths of other schemes are unchanged.
    """
    p = col(c)
    local = F.regexp_replace(p, r"^(file:)?/+", "/")
    return F.when(p.rlike(r"^(file:)?/"), F.concat(F.lit("file:"), local)).otherwise(p)


def table_root(c: str | Column) -> Column:
    """Table folder of a data file path: the text before ``/data/``.

    A leading ``file:`` and any run of leading slashes become one ``/``.
    """
    p = col(c)
    before = F.substring_index(p, "/data/", 1)
    return F.regexp_replace(before, r"^(file:)?/+", "/")


def partition_value(c: str | Column) -> Column:
    """Stamp partition of a path (``.../ingestion_timestamp_ms=<n>/...``), or NULL."""
    digits = F.regexp_extract(col(c), r"ingestion_timestamp_ms=(-?\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))
