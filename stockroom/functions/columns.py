"""Column expressions shared by the reports and checks.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A time of day as text: H:MM, HH:MM or HH:MM:SS, minutes and seconds two digits each.
TIME_OF_DAY_PATTERN = r"^(?:([0-9]{1,2}):([0-5][0-9])|([0-9]{2}):([0-5][0-9]):([0-5][0-9]))$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def time_text_seconds(c: str | Column) -> Column:
    """Seconds since midnight of a time-of-day text, null when not a valid time.

    Valid text, after stripping white space, is H:MM, HH:MM or HH:MM:SS with the
    hour 0 to 23; seconds default to 0.
    """
    text = strip_space(c)
    short_h = F.regexp_extract(text, TIME_OF_DAY_PATTERN, 1)
    short_m = F.regexp_extract(text, TIME_OF_DAY_PATTERN, 2)
    long_h = F.regexp_extract(text, TIME_OF_DAY_PATTERN, 3)
    long_m = F.regexp_extract(text, TIME_OF_DAY_PATTERN, 4)
    long_s = F.regexp_extract(text, TIME_OF_DAY_PATTERN, 5)
    is_short = short_h != ""
    # try_cast: an unmatched text yields empty captures, which must become null,
    # not an error, however the expression is evaluated.
    hour = F.when(is_short, short_h).otherwise(long_h).try_cast("int")
    minute = F.when(is_short, short_m).otherwise(long_m).try_cast("int")
    second = F.when(is_short, F.lit(0)).otherwise(long_s.try_cast("int"))
    matched = text.rlike(TIME_OF_DAY_PATTERN)
    return F.when(matched & (hour <= 23), hour * 3600 + minute * 60 + second).cast("int")


# A date and time as text: YYYY-MM-DD HH:MM:SS.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def date_time_value(c: str | Column) -> Column:
    """Timestamp of a date-and-time text, white space around it ignored; null when not a real one."""
    text = strip_space(c)
    return F.when(text.rlike(DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def typed_value(c: str | Column, target: T.DataType) -> Column:
    """A text column in its stored type, null when malformed: a time of day or a date and time."""
    return date_time_value(c) if isinstance(target, T.TimestampNTZType) else time_text_seconds(c)


def text_pattern(target: T.DataType) -> str | None:
    """How a value of a type is written as text; None if any text will do."""
    if isinstance(target, T.IntegralType):
        return r"^[+-]?[0-9]+$"
    if isinstance(target, T.DecimalType):
        decimals = rf"(\.[0-9]{{1,{target.scale}}})?" if target.scale else ""
        return rf"^[+-]?[0-9]+{decimals}$"
    if isinstance(target, T.DateType):
        return "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
        return r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
    return None


def converted(df: DataFrame, name: str, target: T.DataType) -> Column:
    """A column of any type in its declared type; null where the value does not fit.

    Text must be written in the type's plain form (white space around it is
    ignored), so that no digit is lost: ``1.234`` is no price with two decimals.
    """
    given = df.schema[name].dataType
    if given == target:
        return F.col(name)
    pattern = text_pattern(target) if isinstance(given, T.StringType) else None
    if pattern is None:
        return F.col(name).try_cast(target)
    text = strip_space(name)
    return F.when(text.rlike(pattern), text.try_cast(target))


def time_seconds(df: DataFrame, name: str) -> Column:
    """Seconds since midnight of a time column, held as text or, once loaded, as seconds."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return time_text_seconds(name)
    return F.col(name)


def invalid_text(c: str | Column, target: T.DataType) -> Column:
    """True when the text is present but does not read as the stored type."""
    return col(c).isNotNull() & typed_value(c, target).isNull()


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end``; null if either is null."""
    return F.datediff(col(end), col(start))


def truncated_mean(c: str | Column) -> Column:
    """Mean of integers truncated toward zero, as integer division does (-7/2 is -3).

    Null values are left out; with no value the result is null.
    """
    return truncated_ratio(F.sum(col(c)), F.count(col(c)))


def truncated_ratio(total: Column, n: Column) -> Column:
    """Integer quotient ``total / n`` truncated toward zero; null when ``n`` is 0.

    The remainder takes the sign of the dividend, so subtracting it leaves an
    exact multiple of n whose quotient is the truncated value.
    """
    return F.when(n > 0, ((total - total % n) / n).cast("bigint"))


def local_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone.

    Computed from its calendar fields, so the value (and the order of values)
    is the same whatever the session time zone.
    """
    ts = col(c)
    day_micros = F.lit(86_400_000_000)
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    seconds = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(ts)).cast("long") * day_micros + clock + seconds


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col(c).cast("date"), "month")


def in_year(c: str | Column, year: int) -> Column:
    """Date falls in a calendar year, written as a range so it reaches the file scan."""
    return (col(c) >= F.lit(dt.date(year, 1, 1))) & (col(c) < F.lit(dt.date(year + 1, 1, 1)))


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def key_text(columns: Iterable[str | Column]) -> Column:
    """Key values as text joined by '|', a null part as empty text."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws("|", *parts)


def named_flags(flags: Iterable[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true; false and null leave no entry."""
    items = [F.when(cond, F.lit(name)) for name, cond in flags]
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))
