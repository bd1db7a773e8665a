"""Time buckets derived from epoch values.

Calendar fields are computed with integer arithmetic on the epoch value, so
they are UTC whatever the session time zone is and stay inside whole-stage
codegen.  A different zone is applied by shifting the epoch by that zone's
offset first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# The Gregorian calendar repeats after this many days, which are 400 years.
CYCLE_DAYS = 146_097
# Hours from 1970 on that a timestamp can hold.
TIMESTAMP_HOURS = 2_562_047_787
CAL_COLS = ("year", "month", "day", "hour", "minute")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col, n: int) -> Column:
    """Integer floor of ``col / n`` as a long, exact for every 64-bit value."""
    value = _c(col).cast("long")
    below = F.when(value % F.lit(n) < 0, 1).otherwise(0)
    return F.call_function("div", value, F.lit(n).cast("long")) - below


def local_millis(ms, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted so that UTC arithmetic yields wall time in ``tz``.

    Times that no timestamp can hold stay in UTC.
    """
    ms = _c(ms)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return ms
    near = F.when(F.abs(floor_div(ms, MS_PER_HOUR)) < TIMESTAMP_HOURS - 24, ms)  # a timestamp can hold it in any zone
    return F.coalesce(F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(near), tz)), ms)


def calendar_columns(ms, tz: str = "UTC", clock: int = 24) -> dict[str, Column]:
    """year, month, day, hour, minute of an epoch-ms column.

    ``clock=12`` gives the hour on a 12-hour clock (0 and 12 become 12), the
    layout of the original minute directories.  Every 64-bit time has a date:
    years far from today are counted on from the same calendar.
    """
    local = local_millis(ms, tz)
    days = floor_div(local, MS_PER_DAY)
    date = F.date_from_unix_date(F.pmod(days, F.lit(CYCLE_DAYS)).cast("int"))
    hour = F.pmod(floor_div(local, MS_PER_HOUR), F.lit(24)).cast("int")
    if clock == 12:
        hour = (F.pmod(hour + F.lit(11), F.lit(12)) + F.lit(1)).cast("int")
    elif clock != 24:
        raise ValueError("clock must be 12 or 24")
    return {
        "year": (F.year(date) + 400 * floor_div(days, CYCLE_DAYS)).cast("int"),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour,
        "minute": F.pmod(floor_div(local, MS_PER_MINUTE), F.lit(60)).cast("int"),
    }


def minute_path_of(year, month, day, hour, minute) -> Column:
    """'year=Y/month=M/day=D/hour=H/minute=MI' without leading zeros."""
    return F.format_string(
        "year=%d/month=%d/day=%d/hour=%d/minute=%d",
        _c(year), _c(month), _c(day), _c(hour), _c(minute),
    )


def minute_path(ms, tz: str = "UTC", clock: int = 24) -> Column:
    """Minute directory path of an epoch-ms column; null when the time is null."""
    cal = calendar_columns(ms, tz, clock)
    return F.when(_c(ms).isNotNull(), minute_path_of(*cal.values()))


def with_time_partitions(df, ms, tz: str = "UTC", clock: int = 24, path: str | None = "path"):
    """Adds the five calendar columns (and optionally the minute path)."""
    cal = calendar_columns(ms, tz, clock)
    out = df.withColumns(cal)
    if path:
        out = out.withColumn(path, F.when(_c(ms).isNotNull(), minute_path_of(*CAL_COLS)))
    return out


def hour_end_from_millis(ms) -> Column:
    """End of the hour holding the time, in epoch seconds: 01:00:00.000 maps to 02:00."""
    return (floor_div(ms, MS_PER_HOUR) + F.lit(1)) * F.lit(3600)


def hour_end_from_seconds(seconds) -> Column:
    return (floor_div(seconds, 3600) + F.lit(1)) * F.lit(3600)


def hour_start(ms) -> Column:
    """Start of the UTC hour holding an epoch-ms time; null if no timestamp can hold it."""
    hours = floor_div(ms, MS_PER_HOUR)
    return F.timestamp_millis(F.when(F.abs(hours) <= TIMESTAMP_HOURS, hours) * F.lit(MS_PER_HOUR))


def instant(ms) -> Column:
    """Timestamp of an epoch-ms time; null if no timestamp can hold it."""
    ms = _c(ms)
    return F.timestamp_millis(F.when(ms.between(-TIMESTAMP_HOURS * MS_PER_HOUR, TIMESTAMP_HOURS * MS_PER_HOUR), ms))


def is_dated(ms) -> Column:
    """Whether timestamps can hold an epoch-ms time and the two days around it; false for null."""
    most = (TIMESTAMP_HOURS - 48) * MS_PER_HOUR
    return F.coalesce(_c(ms).between(-most, most), F.lit(False))


def millis_between(start, end) -> Column:
    """Milliseconds from one epoch-ms time to another, at most the largest long."""
    start, end = _c(start), _c(end)
    return F.coalesce(F.try_subtract(end, start), F.when(start.isNotNull() & end.isNotNull(), F.lit(2**63 - 1)))


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, truncating microseconds."""
    return F.unix_millis(_c(ts))
