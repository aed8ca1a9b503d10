"""Cleaning and labelling of raw flight records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.functions.flight import (
    GRACE_MINUTES,
    delay_label,
    first_cause,
    has_clock_time,
    is_complete,
    scheduled_minute,
)
from pushback.schema import CAUSE_COLUMNS, REQUIRED_COLUMNS


def drop_incomplete(
    flights: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows that are missing a required value. Duplicates and nulls in other columns are kept."""
    return flights.filter(is_complete(required_cols))


def label_delayed(
    flights: DataFrame, grace_minutes: float = GRACE_MINUTES
) -> DataFrame:
    """Add the `is_delayed` label."""
    return flights.withColumn("is_delayed", delay_label(grace_minutes))


def attribute_cause(
    flights: DataFrame, causes: Mapping[str, str] = CAUSE_COLUMNS
) -> DataFrame:
    """Add `delay_cause`. It is derived independently of the label, so a delayed flight may have no cause."""
    return flights.withColumn("delay_cause", first_cause(causes))


def clean(flights: DataFrame) -> DataFrame:
    """Drop incomplete flights and add `is_delayed` and `delay_cause`, keeping all input columns."""
    return attribute_cause(label_delayed(drop_incomplete(flights)))


def drop_null_dates(flights: DataFrame) -> DataFrame:
    """Drop flights with a null `fl_date`."""
    return flights.filter("fl_date IS NOT NULL")


def with_month(flights: DataFrame) -> DataFrame:
    """Drop flights with a null date and add `month` (1 to 12)."""
    return drop_null_dates(flights).withColumn("month", F.month("fl_date"))


def filter_by_month(flights: DataFrame, month: int) -> DataFrame:
    """Return the flights in the given month, across all years."""
    return flights.filter(F.month("fl_date") == month)


def with_scheduled_minute(flights: DataFrame) -> DataFrame:
    """Keep flights with a date and a valid scheduled time, and combine the two into `minute`."""
    return (
        drop_null_dates(flights)
        .filter(has_clock_time())
        .withColumn("minute", scheduled_minute())
    )
