"""Streaming jobs for incoming flight records.

Aggregations are keyed by month of the year, route or feature key, so a group is never final and there is no
watermark. Late rows are always counted, and state size grows with the number of keys rather than flights.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pushback.model.features import FEATURES, add_features
from pushback.model.log_odds import DelayModel
from pushback.model.store import save_model
from pushback.operators.cleaning import clean, with_month
from pushback.operators.grouping import (
    DELAY_COUNT_MEASURES,
    aggregate_finest_grain,
    roll_up,
)
from pushback.operators.lookup import KeyTotals
from pushback.operators.ordering import top_n_with_rank
from pushback.operators.reports import BY_ROUTE, MONTHLY_SUMMARY, TOP_COUNT
from pushback.sources.lake import Dataset, Lake
from pushback.sources.scratch import materialized
from pushback.streaming.arrivals import (
    UNLIMITED_FILE_AGE,
    FileStreamSource,
    sized_state,
    await_queries,
)

MONTH_FOLDERS = Dataset("live", "flights_by_month", "parquet")
SUMMARY = Dataset("live", "monthly_summary", stays_readable=True)
TOP_ROUTES = Dataset("live", "top_routes", stays_readable=True)
LIVE_MODEL = Dataset("models", "live_delay_model")


def _read_clean_stream(lake: Lake, source: FileStreamSource) -> DataFrame:
    return clean(source.read(lake.spark, "flights"))


def start_month_folders(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Clean and label incoming flights, and append them to a dataset partitioned by month."""
    return [
        arrivals.append_to(
            lake, MONTH_FOLDERS, with_month(_read_clean_stream(lake, arrivals)), "month"
        )
    ]


def _start_monthly_summary_query(
    lake: Lake, arrivals: FileStreamSource
) -> StreamingQuery:
    def process_batch(totals: DataFrame) -> None:
        lake.write(SUMMARY, MONTHLY_SUMMARY.from_totals(totals))

    reader = lake.spark.readStream.schema(
        "dep_delay double, arr_delay double, month int"
    )
    totals = MONTHLY_SUMMARY.totals(
        reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
            lake.path(MONTH_FOLDERS)
        )
    )
    # Each task emits at most twelve partial aggregates, so one state partition is enough.
    with sized_state(lake.spark, partitions=1):
        return arrivals.for_each_batch(
            lake, SUMMARY, totals, process_batch, mode="complete"
        )


def start_monthly_job(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Start the streaming monthly job, which appends to month partitions and overwrites the summary after each batch.

    The summary streams two columns from the committed output, so input files are parsed once and only persisted
    flights are counted. Without a poll interval, the ingestion query must therefore finish first.
    """
    ingestion_queries = start_month_folders(lake, arrivals)
    if not arrivals.poll_interval:
        await_queries(ingestion_queries)
    return [*ingestion_queries, _start_monthly_summary_query(lake, arrivals)]


def start_top_routes(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Overwrite the ranking of the most delayed routes after each batch. State retains totals for all routes."""

    def process_batch(totals: DataFrame) -> None:
        lake.write(
            TOP_ROUTES,
            top_n_with_rank(BY_ROUTE.from_totals(totals), BY_ROUTE.order, TOP_COUNT),
        )

    totals = BY_ROUTE.totals(_read_clean_stream(lake, arrivals))
    with sized_state(lake.spark):
        return [
            arrivals.for_each_batch(
                lake, TOP_ROUTES, totals, process_batch, mode="complete"
            )
        ]


def start_weight_refresh(
    lake: Lake, arrivals: FileStreamSource
) -> list[StreamingQuery]:
    """Train on every clean flight, and save the prior and all weights together after every batch."""

    def process_batch(base_counts: DataFrame) -> None:
        with materialized(
            roll_up(base_counts, FEATURES, DELAY_COUNT_MEASURES)
        ) as counts:
            save_model(
                lake,
                DelayModel(
                    KeyTotals.measure(counts, FEATURES, list(DELAY_COUNT_MEASURES))
                ),
                LIVE_MODEL,
            )

    base_counts = aggregate_finest_grain(
        add_features(_read_clean_stream(lake, arrivals)), FEATURES, DELAY_COUNT_MEASURES
    )
    with sized_state(lake.spark):
        return [
            arrivals.for_each_batch(
                lake, LIVE_MODEL, base_counts, process_batch, mode="complete"
            )
        ]
