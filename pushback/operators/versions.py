"""Version history of flight records (SCD Type 2), with a validity interval for each version."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.operators.feed import PRECEDENCE_COLUMNS, winning_messages
from pushback.operators.lookup import estimate_key_counts, lookup, semi_join, anti_join
from pushback.schema import FLIGHT_COLUMNS
from pushback.settings import HOT_KEY_ROWS
from pushback.sources.scratch import materialize

_VERSION_COLUMNS = (
    "flight_id",
    "version",
    "message_id",
    "revision",
    "valid_from",
    "valid_to",
    "withdrawn",
    *FLIGHT_COLUMNS,
)
_FLIGHT_KEYS = ("flight_id",)
_FLIGHT_MINUTE_KEYS = ("flight_id", "minute")
_MIN_MINUTE_SENTINEL = -(2**62)
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
# Historical records have nulls in their precedence struct (`standing`), so they sort below any feed message.
_SUPERSEDES_EARLIER_SQL = "best_before IS NULL OR standing > best_before"


def _filter_superseding_records(
    records: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Keep the records that supersede all earlier records in their window partition."""
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("valid_from")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return (
        records.withColumn("best_before", F.max("standing").over(preceding_window))
        .filter(_SUPERSEDES_EARLIER_SQL)
        .drop("best_before")
    )


def _add_version_columns(
    records: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    version = F.row_number().over(window)
    valid_to = F.lead("valid_from").over(window)
    return records.withColumns({"version": version, "valid_to": valid_to})


def _build_versions_by_flight(records: DataFrame) -> DataFrame:
    return _add_version_columns(
        _filter_superseding_records(records, _FLIGHT_KEYS), _FLIGHT_KEYS
    ).select(*_VERSION_COLUMNS)


def _build_versions_by_minute(records: DataFrame) -> DataFrame:
    """Like `_build_versions_by_flight`, but also partitioned by minute, so per-flight windows sort one row per minute."""
    minute = F.expr(
        f"coalesce(floor(unix_seconds(valid_from) / 60), {_MIN_MINUTE_SENTINEL})"
    )
    flight_window = Window.partitionBy("flight_id").orderBy("minute")
    candidates = materialize(
        _filter_superseding_records(
            records.withColumn("minute", minute), _FLIGHT_MINUTE_KEYS
        )
    )
    max_precedence = candidates.groupBy(*_FLIGHT_MINUTE_KEYS).agg(
        F.max("standing").alias("best")
    )
    prior_max_precedence = max_precedence.select(
        *_FLIGHT_MINUTE_KEYS,
        F.max("best")
        .over(flight_window.rowsBetween(*_PRECEDING_ROWS_FRAME))
        .alias("best_before"),
    )
    effective_records = lookup(
        candidates, materialize(prior_max_precedence), _FLIGHT_MINUTE_KEYS
    ).filter(_SUPERSEDES_EARLIER_SQL)

    minute_stats = effective_records.groupBy(*_FLIGHT_MINUTE_KEYS).agg(
        F.count("*").alias("versions"), F.min("valid_from").alias("start")
    )
    minute_boundaries = minute_stats.select(
        *_FLIGHT_MINUTE_KEYS,
        (F.sum("versions").over(flight_window) - F.col("versions")).alias(
            "versions_before"
        ),
        F.lead("start").over(flight_window).alias("next_start"),
    )
    flight_version_exprs = {
        "version": F.expr("int(versions_before + version)"),
        "valid_to": F.coalesce("valid_to", "next_start"),
    }
    minute_versions = _add_version_columns(effective_records, _FLIGHT_MINUTE_KEYS)
    return (
        lookup(minute_versions, materialize(minute_boundaries), _FLIGHT_MINUTE_KEYS)
        .withColumns(flight_version_exprs)
        .select(*_VERSION_COLUMNS)
    )


def build_version_history(flights: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per record that took effect, numbered by `version` and valid over [`valid_from`, `valid_to`).

    A flight's row in `flights`, if any, is its first version and has a null `valid_from`; its latest version has a
    null `valid_to`. Withdrawals and incomplete records also count as versions. Duplicates are removed, and messages
    already superseded on arrival are dropped. Hot flight keys are partitioned by message arrival minute to avoid skew.
    """
    updates = messages.withColumnRenamed("received_at", "valid_from")
    candidates = updates.unionByName(
        flights.select("flight_id", *FLIGHT_COLUMNS), allowMissingColumns=True
    )
    records = winning_messages(candidates, by=["flight_id", "valid_from"]).withColumns(
        {
            "standing": F.struct(*PRECEDENCE_COLUMNS),
            "withdrawn": F.expr("withdrawn IS TRUE"),
        }
    )
    hot_key_threshold = HOT_KEY_ROWS.get(flights.sparkSession)
    counts = estimate_key_counts(messages, _FLIGHT_KEYS, hot_key_threshold, "messages")
    hot_keys = materialize(
        counts.filter(F.col("messages") > hot_key_threshold).select("flight_id")
    )
    if hot_keys.isEmpty():
        return _build_versions_by_flight(records)
    return _build_versions_by_flight(anti_join(records, hot_keys)).union(
        _build_versions_by_minute(semi_join(records, hot_keys))
    )


def get_records_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of flight records at `as_of`, excluding withdrawn flights, for point-in-time reporting."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    has_not_ended = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return versions.filter(has_started & has_not_ended & ~F.col("withdrawn")).select(
        "flight_id", *FLIGHT_COLUMNS
    )
