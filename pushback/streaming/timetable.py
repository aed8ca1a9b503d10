"""Streaming job for incoming timetable entries."""

from pyspark.sql.streaming import StreamingQuery

from pushback.model.features import add_features
from pushback.model.store import load_fixed_model
from pushback.sources.lake import Dataset, Lake
from pushback.streaming.arrivals import FileStreamSource

WARNINGS = Dataset("live", "delay_warnings", "parquet")


def start_warnings(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Score each timetable entry with the saved model and append a warning for each predicted delay."""
    warnings = (
        load_fixed_model(lake)
        .predict(add_features(arrivals.read(lake.spark, "planned_flights")))
        .filter("predicted_delay = 1")
        .select(
            "plan_id",
            "fl_date",
            "airline_code",
            "origin",
            "dest",
            "crs_dep_time",
            "score",
        )
    )
    return [arrivals.append_to(lake, WARNINGS, warnings)]
