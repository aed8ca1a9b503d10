"""Incremental merge of the status feed into the clean layer."""

from pyspark.sql import DataFrame

from pushback.errors import IncompleteDatasetError
from pushback.incremental.id_parts import create_by_flight_id, upsert_by_flight_id
from pushback.operators.cleaning import attribute_cause, drop_incomplete, label_delayed
from pushback.operators.feed import drop_withdrawn, winning_messages
from pushback.sources.lake import CLEAN_FLIGHTS, Dataset, Lake

CORRECTED_FLIGHTS = Dataset("clean", "flights_corrected")

_ROWS = "rows"


def start(lake: Lake, clean_flights: DataFrame) -> None:
    """Initialize the corrected layer from clean flights, partitioned for upserts. Overwrite any existing layer."""
    tables = lake.table_set(CORRECTED_FLIGHTS)
    tables.start_over()
    initial_df = clean_flights.selectExpr(
        "*",
        "int(NULL) AS revision",
        "bigint(NULL) AS message_id",
        "boolean(NULL) AS withdrawn",
    )
    create_by_flight_id(tables, _ROWS, initial_df)
    tables.commit()


def apply(lake: Lake, messages: DataFrame) -> None:
    """Upsert messages, replacing all rows of each affected flight with one row from its latest message.

    Each message is a full record, so missing values are not filled from earlier ones. Withdrawals and incomplete
    messages are retained as tombstones so that a lower revision can't restore the flight.
    """
    tables = lake.table_set(CORRECTED_FLIGHTS)
    if _ROWS not in tables:
        raise IncompleteDatasetError(
            f"There is no layer to merge into under {tables.root}"
        )
    updates = attribute_cause(label_delayed(messages.drop("received_at")))

    def merge(existing_df: DataFrame) -> DataFrame:
        return winning_messages(
            existing_df.filter("message_id IS NOT NULL").unionByName(
                updates, allowMissingColumns=True
            )
        )

    upsert_by_flight_id(tables, _ROWS, updates, merge)
    tables.commit()


def read(lake: Lake) -> DataFrame:
    """Read the corrected layer: the clean layer's columns plus `revision`, which is set for rows from the feed."""
    df = lake.table_set(CORRECTED_FLIGHTS).read(_ROWS)
    return drop_incomplete(drop_withdrawn(df)).drop("message_id", "withdrawn")


def promote(lake: Lake) -> None:
    """Overwrite the clean layer with the corrected layer so that the monthly and model jobs use the corrections."""
    lake.write(CLEAN_FLIGHTS, read(lake).drop("revision"))
