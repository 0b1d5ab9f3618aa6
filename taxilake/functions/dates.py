"""Calendar expressions on wall-clock ``timestamp_ntz`` columns.

Every expression here works on the wall-clock value: ``hour``, ``dayofweek``,
date casts and ``trunc`` never consult the session time zone for
``timestamp_ntz`` input, so results do not move with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import WEEKDAY_NAMES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def reformat_date(col: Column | str, in_format: str = "yyyy-MM-dd",
                  out_format: str = "yyyy-MM") -> Column:
    """Parse a date string and print it in another Spark datetime pattern."""
    return F.date_format(F.to_date(_c(col), in_format), out_format)


def week_period(ts: Column | str) -> Column:
    """The Tuesday 00:00 label of the Monday-to-Sunday week holding ``ts``."""
    monday = F.trunc(_c(ts).cast("date"), "week")
    return F.date_add(monday, 1).cast("timestamp_ntz")


def week_number(period: Column | str) -> Column:
    """ISO-8601 week number of a period label."""
    return F.weekofyear(_c(period)).cast("bigint")


def calendar_year(period: Column | str) -> Column:
    """Calendar year (not the ISO year) of a period label."""
    return F.year(_c(period)).cast("bigint")


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(_c(ts)).cast("bigint")


def day_of_week_num(ts: Column | str) -> Column:
    """Weekday number 0-6 with Sunday as 0."""
    return (F.dayofweek(_c(ts)) - 1).cast("bigint")


def weekday_name(day_num: Column | str) -> Column:
    """Full English weekday name of a weekday number (Sunday = 0); null otherwise."""
    expr = None
    c = _c(day_num)
    for i, name in enumerate(WEEKDAY_NAMES):
        expr = F.when(c == i, F.lit(name)) if expr is None else expr.when(c == i, F.lit(name))
    return expr


def hour_start(ts: Column | str) -> Column:
    """The wall-clock clock hour holding ``ts``."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of a wall-clock timestamp."""
    c = _c(ts)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def month_start(month: Column | str) -> Column:
    """Midnight of the first day of a ``YYYY-MM`` month label."""
    return F.to_timestamp_ntz(F.concat(_c(month), F.lit("-01")), F.lit("yyyy-MM-dd"))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))
    return F.floor(micros / F.lit(1000)).cast("bigint")


REQUEST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_request_time(col: Column | str) -> Column:
    """A request bound ``YYYY-MM-DD[ HH:MM:SS]`` as a wall-clock timestamp.

    A date alone means 00:00. Anything else, or a date or time that does not
    exist (February 30, hour 24, second 60), gives null. The shape is checked
    first because the cast alone also accepts forms such as ``2023-01``.
    """
    c = _c(col)
    return F.when(c.rlike(REQUEST_TIME_PATTERN), c.try_cast("timestamp_ntz"))
