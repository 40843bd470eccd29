"""Timestamp parsing for lake attributes, all in UTC and all failure-safe.

Numbers are read as exact decimals so that epoch milliseconds and seconds
with fractions keep microsecond precision.  Text formats are guarded by
regular expressions, because Spark's format-less parsing also accepts
fragments such as '2024' or '18:27'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.functions.casts import try_cast

# A decimal number: optional sign, digits with optional fraction, optional
# exponent, blanks around allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# ISO-8601 date or date-time with optional fraction and offset.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
               r"([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?$")
DIGITS_PATTERN = r"^\d+$"
# 'a-b-yyyy HH:mm:ss': month first when a <= 12, else day first.
DASHED_PATTERN = r"^(\d{1,2})-(\d{1,2})-\d{4} \d{1,2}:\d{2}:\d{2}$"
# Day of month with an English ordinal suffix, as in '30th July 2024 18:27:00'.
ORDINAL_PATTERN = r"^(\d{1,2})(st|nd|rd|th)\s+"

US_FORMAT = "M/d/yyyy h:mm:ss a"
SQL_FORMAT = "yyyy-MM-dd HH:mm:ss"
SLASH_FORMAT = "yyyy/MM/dd HH:mm:ss"
LONG_MONTH_FORMAT = "MMMM d, yyyy HH:mm:ss"
ORDINAL_FORMAT = "d MMMM yyyy HH:mm:ss"
DAY_FIRST_FORMAT = "dd-MM-yyyy HH:mm:ss"
CONSOLE_FORMAT = "MMMM d, yyyy, HH:mm:ss '(UTC'XXX')'"

#: Stands for any number too large for an exact decimal.
BEYOND = "100000000000000000000"
#: Epoch seconds up to which a number is read as seconds; above, milliseconds.
MILLIS_THRESHOLD = 1e12
# Microseconds of 0001-01-01 and of 9999-12-31 23:59:59.999999 UTC.
_MIN_MICROS = -62135596800000000
_MAX_MICROS = 253402300799999999


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(text) -> Column:
    """Exact decimal of number text, NULL if it is not a plain number.

    A number too large for the decimal becomes ``BEYOND``, which is out of
    range for every integer and time, so it is never mistaken for missing.
    """
    t = _c(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.coalesce(
        try_cast(F.trim(t), "decimal(38,9)"), F.lit(BEYOND).cast("decimal(38,9)")))


def _micros_to_ts(micros: Column) -> Column:
    bounded = F.when((micros >= F.lit(_MIN_MICROS)) & (micros <= F.lit(_MAX_MICROS)), micros)
    return F.timestamp_micros(bounded.cast("bigint"))


def epoch_number_to_ts(num: Column) -> Column:
    """Epoch number to timestamp: above 1e12 milliseconds, else seconds."""
    micros = F.when(num > F.lit(MILLIS_THRESHOLD), num * 1000).otherwise(num * 1000000)
    return _micros_to_ts(try_cast(micros, "decimal(38,0)"))


def epoch_text_to_ts(text) -> Column:
    """Number text to timestamp by :func:`epoch_number_to_ts`; else NULL."""
    return epoch_number_to_ts(number_text(text))


def epoch_millis_text_to_ts(text) -> Column:
    """Number text read as epoch milliseconds."""
    num = number_text(text)
    return _micros_to_ts(try_cast(num * 1000, "decimal(38,0)"))


def epoch_seconds_text_to_ts(text) -> Column:
    num = number_text(text)
    return _micros_to_ts(try_cast(num * 1000000, "decimal(38,0)"))


def iso_to_ts(text) -> Column:
    """ISO-8601 date or date-time; an offset is honoured, none means UTC."""
    t = _c(text)
    return F.when(t.rlike(ISO_PATTERN), try_cast(t, "timestamp"))


def _fmt(t: Column, fmt: str) -> Column:
    return F.try_to_timestamp(t, F.lit(fmt))


def dashed_to_ts(text) -> Column:
    """'a-b-yyyy HH:mm:ss' as month-day when a <= 12, else day-month."""
    t = _c(text)
    first = F.regexp_extract(t, DASHED_PATTERN, 1)
    return F.when(t.rlike(DASHED_PATTERN),
                  F.when(first.cast("int") <= 12, _fmt(t, "M-d-yyyy H:mm:ss"))
                  .otherwise(_fmt(t, "d-M-yyyy H:mm:ss")))


def version_text_to_ts(text) -> Column:
    """A version attribute value: number text as epoch, else ISO-8601."""
    return F.coalesce(epoch_text_to_ts(text), iso_to_ts(text))


def lenient_to_ts(text) -> Column:
    """Free-form date text to UTC; NULL for anything unreadable.

    Digits only are epoch (milliseconds above 1e12, else seconds); then
    ISO-8601; 'M/d/yyyy h:mm:ss a'; 'yyyy-MM-dd HH:mm:ss';
    'yyyy/MM/dd HH:mm:ss'; 'MMMM d, yyyy HH:mm:ss'; an ordinal day then
    month name, year and time; 'a-b-yyyy HH:mm:ss' (month first when a <= 12).
    """
    t = _c(text)
    ordinal = F.when(t.rlike(ORDINAL_PATTERN), F.regexp_replace(t, ORDINAL_PATTERN, "$1 "))
    return F.coalesce(
        F.when(t.rlike(DIGITS_PATTERN), epoch_text_to_ts(t)),
        iso_to_ts(t),
        _fmt(t, US_FORMAT),
        _fmt(t, SQL_FORMAT),
        _fmt(t, SLASH_FORMAT),
        _fmt(t, LONG_MONTH_FORMAT),
        _fmt(ordinal, ORDINAL_FORMAT),
        dashed_to_ts(t),
    )


def strict_to_ts(text, is_number=None) -> Column:
    """The backfill's strict parser, NULL when no rule matches.

    A value tagged as a number is epoch milliseconds; a digit string is
    milliseconds when longer than 10 digits, else seconds; then ISO-8601,
    'M/d/yyyy h:mm:ss a', 'yyyy-MM-dd HH:mm:ss', 'dd-MM-yyyy HH:mm:ss'.
    Use :func:`strict_or_fail` to stop the job on unreadable values.
    """
    t = _c(text)
    digits = F.when(t.rlike(DIGITS_PATTERN),
                    F.when(F.length(t) > 10, epoch_millis_text_to_ts(t))
                    .otherwise(epoch_seconds_text_to_ts(t)))
    parsed = F.coalesce(digits, iso_to_ts(t), _fmt(t, US_FORMAT), _fmt(t, SQL_FORMAT),
                        _fmt(t, DAY_FIRST_FORMAT))
    if is_number is not None:
        parsed = F.when(is_number, epoch_millis_text_to_ts(t)).otherwise(parsed)
    return parsed


def strict_or_fail(text, is_number=None) -> Column:
    """:func:`strict_to_ts`, raising an error for a non-NULL unreadable value."""
    t = _c(text)
    parsed = strict_to_ts(t, is_number)
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable timestamp: "), t))
                  .cast("timestamp")).otherwise(parsed)


# Console form: 'November 20, 2024, 19:07:25 (UTC+02:00)'.
CONSOLE_PATTERN = r"^[A-Za-z]+ \d{1,2}, \d{4}, \d{2}:\d{2}:\d{2} \(UTC[+-]\d{2}:\d{2}\)$"


def console_to_ts(text) -> Column:
    """Console time text with a UTC offset, converted to UTC."""
    t = _c(text)
    return F.when(t.rlike(CONSOLE_PATTERN), _fmt(t, CONSOLE_FORMAT))


#: Upper bound (exclusive) of epoch seconds accepted as a day: 2100-01-01.
EPOCH_SECONDS_LIMIT = 4102444800


def bounded_epoch_to_date(text) -> Column:
    """Epoch seconds to a UTC day when 0 < value < 4102444800, else NULL."""
    num = number_text(text)
    ok = (num > 0) & (num < F.lit(EPOCH_SECONDS_LIMIT))
    return F.when(ok, F.to_date(_micros_to_ts(try_cast(num * 1000000, "decimal(38,0)"))))
