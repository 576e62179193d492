"""Null-safe arithmetic, time and number-formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark would otherwise order NaN above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num, den) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(num), _col(den))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


# ISO day and time: T or space, minutes, optional seconds and fraction, optional
# offset (Z or +-hh:mm).  Anything else is not a publication time.
_ISO_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_timestamp(s) -> Column:
    """Parse an ISO publication time; a missing offset means UTC, junk gives NULL.

    The text is rebuilt in one canonical form (``T``, seconds, explicit offset)
    before the cast, so the result does not depend on the session time zone.
    Impossible days such as 31 February give NULL.
    """
    s = F.trim(_col(s))
    day = F.regexp_extract(s, _ISO_TS, 1)
    hm = F.regexp_extract(s, _ISO_TS, 2)
    secs = F.regexp_extract(s, _ISO_TS, 3)
    offset = F.regexp_extract(s, _ISO_TS, 5)
    canonical = F.concat(
        day, F.lit("T"), hm,
        F.when(secs == "", F.lit(":00")).otherwise(secs),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    return F.when(s.rlike(_ISO_TS), canonical.try_cast("timestamp"))


def decimal_text(x) -> Column:
    """Plain decimal text that reads back as the same double, e.g. ``1234.0`` or ``0.00012``.

    Spark's own text of a double has all its digits; where that text has an exponent, the
    point is moved by string functions, so no digit is lost at any size.
    """
    text = _col(x).cast("string")
    digits = F.regexp_replace(text, r"^-?(\d)\.(?:0(?=E))?(\d*)E.*$", "$1$2")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    large = F.overlay(F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), F.lit("0")), F.lit("."), exponent + 2, F.lit(0))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def with_computed(df, name: str, expr: Column):
    """Add column ``name`` = ``expr``, evaluated once per row.

    The optimizer normally inlines a projected expression into every place that
    uses it, including the body of a lambda, where it would be evaluated once
    per array element.  Producing the value from a one-element generator keeps it
    a plain column for everything downstream.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
