"""Row-level column expressions for flight records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushback.functions import ColumnOrName, as_column
from pushback.schema import CAUSE_COLUMNS, NO_CAUSE, REQUIRED_COLUMNS

# A departure more than this many minutes late counts as delayed.
GRACE_MINUTES = 15
# Width of a distance bucket, in miles.
BUCKET_MILES = 500

MINUTES_PER_DAY = 24 * 60


def is_complete(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return whether all required columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def delay_label(grace_minutes: float = GRACE_MINUTES) -> Column:
    """Return 1 if the departure delay is strictly greater than `grace_minutes`, otherwise 0."""
    return F.expr(f"if(dep_delay > {grace_minutes}, 1, 0)")


def first_cause(causes: Mapping[str, str] = CAUSE_COLUMNS) -> Column:
    """Return the first cause with positive delay minutes, which is not necessarily the largest."""
    when_clauses = " ".join(
        f"WHEN {column} > 0 THEN {cause!r}" for cause, column in causes.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE {NO_CAUSE!r} END")


def largest_cause(causes: Mapping[str, str] = CAUSE_COLUMNS) -> Column:
    """Return the cause with the largest positive delay, breaking ties by the order of `causes`."""
    max_minutes = f"greatest(0, {', '.join(causes.values())})"
    when_clauses = " ".join(
        f"WHEN {column} THEN {cause!r}" for cause, column in causes.items()
    )
    return F.expr(f"CASE {max_minutes} WHEN 0 THEN {NO_CAUSE!r} {when_clauses} END")


def departure_hour(hhmm: ColumnOrName) -> Column:
    """Extract the hour from an hhmm time. 2400 maps to hour 24; invalid times are not corrected."""
    return (as_column(hhmm) / 100).cast("int")


def distance_bucket(miles: ColumnOrName, width: int = BUCKET_MILES) -> Column:
    """Return the bucket index: 0 for up to and including `width` miles, 1 for the next `width`, and so on."""
    return ((as_column(miles) - 1) / width).try_cast("int")


def has_clock_time() -> Column:
    """Return whether the scheduled departure is a valid time from 0000 to 2400, or null if it is missing."""
    return F.expr("crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60")


def scheduled_minute() -> Column:
    """Return the scheduled departure as minutes since 1970-01-01 00:00, in the timetable's local time."""
    return F.expr(
        f"unix_date(fl_date) * {MINUTES_PER_DAY}L + crs_dep_time div 100 * 60 + crs_dep_time % 100"
    )


def report_lag_minutes(time_zone: str) -> Column:
    """Return the whole minutes from actual departure to `received_at`, or null without a valid departure time.

    `time_zone` is the time zone of the timetable's dates and times.
    """
    received_minute = (
        f"floor(unix_seconds(from_utc_timestamp(received_at, {time_zone!r})) / 60)"
    )
    return F.when(
        has_clock_time(), F.expr(f"{received_minute} - dep_delay") - scheduled_minute()
    )
