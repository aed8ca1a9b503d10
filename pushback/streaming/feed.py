"""Streaming jobs for the status feed, whose messages can update or delete flights that were already aggregated.

Spark's streaming aggregations don't support retractions, so each batch goes through `pushback.incremental`. Late
messages are always accepted, and replaying a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushback.incremental.records import upsert_messages, read_current_records
from pushback.incremental.totals import CorrectedTotals
from pushback.model.features import add_features
from pushback.model.metrics import CONFUSION_COUNTS
from pushback.model.store import load_fixed_model
from pushback.operators.reports import MONTHLY_SUMMARY
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources.lake import Dataset, Lake
from pushback.streaming.arrivals import FileStreamSource

CURRENT_FLIGHTS = Dataset("live", "current_flights")
CORRECTED_SUMMARY = Dataset("live", "corrected_monthly_summary", stays_readable=True)
MODEL_OUTCOMES = Dataset("live", "model_outcomes", stays_readable=True)

_MONTH_TOTALS = CorrectedTotals(
    Dataset("state", CORRECTED_SUMMARY.name),
    MONTHLY_SUMMARY.keys,
    MONTHLY_SUMMARY.measures,
)
_OUTCOME_TOTALS = CorrectedTotals(
    Dataset("state", MODEL_OUTCOMES.name),
    ["fl_date", "airline_code"],
    {"flights": "1", **CONFUSION_COUNTS},
)


def start_current_flights(
    lake: Lake, arrivals: FileStreamSource
) -> list[StreamingQuery]:
    """Upsert feed messages into a table of current flight records; see `read_current_flights`."""

    def process_batch(messages: DataFrame) -> None:
        tables = lake.table_set(CURRENT_FLIGHTS)
        upsert_messages(tables, messages)
        tables.commit()

    return [
        arrivals.for_each_batch(
            lake,
            CURRENT_FLIGHTS,
            arrivals.read(lake.spark, "flight_feed"),
            process_batch,
        )
    ]


def read_current_flights(lake: Lake) -> DataFrame:
    """Read the latest record for each non-deleted flight, including incomplete records."""
    records = read_current_records(lake.table_set(CURRENT_FLIGHTS))
    return records.select("flight_id", "message_id", "revision", *FLIGHT_COLUMNS)


def start_corrected_summary(
    lake: Lake, arrivals: FileStreamSource
) -> list[StreamingQuery]:
    """Maintain the monthly summary of the feed, counting each flight once with its latest values."""

    def process_batch(messages: DataFrame) -> None:
        totals = _MONTH_TOTALS.apply(
            lake, messages.withColumn("month", F.month("fl_date"))
        )
        lake.write(
            CORRECTED_SUMMARY,
            MONTHLY_SUMMARY.from_totals(totals.filter("month IS NOT NULL").coalesce(1)),
        )

    return [
        arrivals.for_each_batch(
            lake,
            CORRECTED_SUMMARY,
            arrivals.read(lake.spark, "flight_feed"),
            process_batch,
        )
    ]


def start_model_monitor(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Maintain the saved model's confusion matrix counts per day and airline.

    Each prediction is stored with its message, so a correction retracts the originally counted result, even if the
    stream has since been restarted with a newer model.
    """
    model = load_fixed_model(lake)

    def process_batch(messages: DataFrame) -> None:
        predictions = model.predict(add_features(messages)).select(
            *messages.columns, "predicted_delay"
        )
        lake.write(
            MODEL_OUTCOMES, _OUTCOME_TOTALS.apply(lake, predictions).drop("flights")
        )

    return [
        arrivals.for_each_batch(
            lake,
            MODEL_OUTCOMES,
            arrivals.read(lake.spark, "flight_feed"),
            process_batch,
        )
    ]
