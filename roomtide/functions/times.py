"""UTC calendar arithmetic that gives the same answer whatever the session's time zone is."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(moment: datetime) -> datetime:
    """``moment`` in UTC; a time without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def period_start(moment: datetime, length: timedelta) -> datetime:
    """The start of the clock-aligned period that holds ``moment``."""
    return to_utc(moment) - (to_utc(moment) - EPOCH) % length


def to_micros(span: timedelta) -> int:
    return span // MICROSECOND


def to_interval_string(span: timedelta) -> str:
    """``span`` as windows, watermarks and triggers take it."""
    return f"{to_micros(span)} microseconds"


def timestamp_lit(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit(to_micros(to_utc(moment) - EPOCH)))


def valid_timestamp_or_null(time: ColumnLike) -> Column:
    """``time`` if it falls in the years 1 to 9999, else null."""
    time = as_column(time)
    return F.when(
        time.between(timestamp_lit(datetime.min), timestamp_lit(datetime.max)), time
    )


def shift_timestamp(time: ColumnLike, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def period_index(time: ColumnLike, length: timedelta) -> Column:
    """How many whole periods lie between 1970 and ``time``."""
    since_epoch = F.unix_micros(time)
    step = F.lit(to_micros(length))
    return F.call_function("div", since_epoch - F.pmod(since_epoch, step), step)


def floor_time(time: ColumnLike, length: timedelta) -> Column:
    """The start of the clock-aligned period that holds ``time``."""
    return F.timestamp_micros(period_index(time, length) * to_micros(length))


def trunc_hour(time: ColumnLike = "timestamp") -> Column:
    return floor_time(time, HOUR)


def hour_of_day(time: ColumnLike = "timestamp") -> Column:
    return F.pmod(period_index(time, HOUR), F.lit(24)).cast("int")


def trunc_day(time: ColumnLike = "timestamp") -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def trunc_week(time: ColumnLike = "timestamp") -> Column:
    """The Monday of the week."""
    return F.trunc(trunc_day(time), "week")


def trunc_month(time: ColumnLike = "timestamp") -> Column:
    """The first day of the month. Group by this, and format it only afterwards."""
    return F.trunc(trunc_day(time), "month")


def format_month(day: ColumnLike) -> Column:
    return F.date_format(day, "yyyy-MM")


def format_datetime_month(moment: datetime) -> str:
    moment = to_utc(moment)
    return f"{moment.year:04d}-{moment.month:02d}"


def start_of_day(day: ColumnLike) -> Column:
    """The first instant of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * to_micros(DAY))


def format_time_of_day(time: ColumnLike) -> Column:
    """``HH:MM:SS`` on the 24-hour clock, the fraction cut off."""
    minute, second = (
        F.pmod(period_index(time, unit), F.lit(60)) for unit in (MINUTE, SECOND)
    )
    return F.format_string("%02d:%02d:%02d", hour_of_day(time), minute, second)
