"""Process status feed messages, which report, correct or withdraw flights and may be out of order or duplicated."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.flight import report_lag_minutes
from pushback.operators.grouping import sum_by
from pushback.operators.ordering import compute_weighted_percentiles

# Among messages for the same flight, the one that sorts highest by these columns takes precedence.
PRECEDENCE_COLUMNS = ("revision", "message_id")

_SECONDS_PER_DAY = 24 * 60 * 60


def winning_messages(
    messages: DataFrame, by: Sequence[str] = ("flight_id",)
) -> DataFrame:
    """Return the highest-precedence message per `by` key (per flight by default).

    Spark keeps only the top row per key in each partition before the shuffle, so hot keys don't cause skew.
    """
    latest_first = Window.partitionBy(*by).orderBy(*map(F.desc, PRECEDENCE_COLUMNS))
    return (
        messages.withColumn("standing", F.row_number().over(latest_first))
        .filter("standing = 1")
        .drop("standing")
    )


def drop_withdrawn(messages: DataFrame) -> DataFrame:
    """Filter out withdrawal messages, treating a null `withdrawn` flag as false."""
    return messages.filter("withdrawn IS NOT TRUE")


def current_records(messages: DataFrame) -> DataFrame:
    """Return each flight's highest-precedence message, unless that message is a withdrawal."""
    return drop_withdrawn(winning_messages(messages))


def compute_feed_latency(
    messages: DataFrame, history: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Compute per-airline percentiles of the minutes between a flight's actual departure and its first report.

    Each flight counts once, using the airline and departure from its first message that has a departure. Messages for
    flights in `history` are corrections and are excluded.
    """
    reports = (
        drop_withdrawn(messages)
        .withColumn("minutes", report_lag_minutes(time_zone))
        .filter("minutes IS NOT NULL")
    )
    earliest = F.min_by(
        F.struct("airline_code", "minutes"), F.struct("received_at", "message_id")
    )
    per_flight = reports.groupBy("flight_id").agg(earliest.alias("report"))
    first_reports = per_flight.join(
        history.select("flight_id").distinct(), "flight_id", "anti"
    ).select("report.*")
    counts = sum_by(first_reports, ["airline_code", "minutes"], {"flights": "1"})
    return compute_weighted_percentiles(counts, ["airline_code"], "minutes", "flights")


def split_backlog_by_day(messages: DataFrame, max_batches: int) -> Iterator[DataFrame]:
    """Split a backlog into at most `max_batches` batches of whole UTC days of `received_at`, oldest first."""
    day_sql = f"floor(unix_seconds(received_at) / {_SECONDS_PER_DAY})"
    first_day, last_day = messages.selectExpr(
        f"min({day_sql})", f"max({day_sql})"
    ).first()
    if first_day is None:
        return
    days_per_batch = (last_day - first_day) // max_batches + 1
    for start in range(first_day, last_day + 1, days_per_batch):
        since, until = (
            F.timestamp_seconds(F.lit(day * _SECONDS_PER_DAY))
            for day in (start, start + days_per_batch)
        )
        yield messages.filter(
            (F.col("received_at") >= since) & (F.col("received_at") < until)
        )
