"""Track the latest message per flight and derive a changelog of clean flights from each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.incremental.history import History
from pushback.incremental.id_parts import upsert_by_flight_id
from pushback.operators.cleaning import clean
from pushback.operators.feed import PRECEDENCE_COLUMNS, drop_withdrawn
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources.table_set import TableSet

_LATEST_MESSAGES = "winning_messages"


def upsert_messages(tables: TableSet, messages: DataFrame) -> DataFrame:
    """Upsert a batch into the latest-message table. Withdrawals are kept as tombstones to reject stale messages.

    Return the flights whose latest message changed, with `winner` and `superseded` structs. `superseded` is null
    for a flight's first message.
    """
    payload_columns = [
        name
        for name in messages.columns
        if name not in ("flight_id", "received_at", *PRECEDENCE_COLUMNS)
    ]
    updates = messages.select(
        "flight_id", F.struct(*PRECEDENCE_COLUMNS, *payload_columns).alias("winner")
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.selectExpr("flight_id", "winner", "winner AS earlier")
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("flight_id")
            .agg(F.max("winner").alias("winner"), F.max("earlier").alias("earlier"))
            .withColumn(
                "just_changed",
                F.expr("winner.message_id IS DISTINCT FROM earlier.message_id"),
            )
            .selectExpr(
                "flight_id",
                "just_changed",
                "if(just_changed, winner, earlier) AS winner",
                "if(just_changed, earlier, NULL) AS superseded",
            )
        )

    return upsert_by_flight_id(tables, _LATEST_MESSAGES, updates, merge).filter(
        "just_changed"
    )


def read_current_records(tables: TableSet) -> DataFrame:
    """Read the latest message for each flight, excluding withdrawn flights."""
    return drop_withdrawn(tables.read(_LATEST_MESSAGES).select("flight_id", "winner.*"))


def build_signed_changes(
    accepted_updates: DataFrame, history: History | None = None
) -> DataFrame:
    """Convert accepted updates into clean flight inserts (`sign` 1) and retractions (`sign` -1).

    A flight's first message retracts all of its rows in `history`.
    """
    signed_records = accepted_updates.selectExpr(
        "flight_id", "stack(2, 1, winner, -1, superseded) AS (sign, record)"
    )
    changes = drop_withdrawn(signed_records.select("flight_id", "sign", "record.*"))
    if history is not None:
        first_update_ids = accepted_updates.filter(
            "superseded.message_id IS NULL"
        ).select("flight_id")
        retractions = history.rows_of(first_update_ids).selectExpr(
            "flight_id", "-1 AS sign", *FLIGHT_COLUMNS
        )
        changes = changes.unionByName(retractions, allowMissingColumns=True)
    return clean(changes)
