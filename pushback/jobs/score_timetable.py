"""Scoring job: predict delays for the upcoming timetable using only the saved model."""

from pyspark.sql import DataFrame

from pushback.model.store import load_model
from pushback.model.timetable import predict_timetable
from pushback.sources.lake import Dataset, Lake

PLANNED_PREDICTIONS = Dataset("curated", "planned_predictions")


def run(lake: Lake, planned: DataFrame) -> DataFrame:
    """Score the planned flights, overwrite the saved predictions and return them."""
    lake.write(PLANNED_PREDICTIONS, predict_timetable(load_model(lake), planned))
    return lake.read(PLANNED_PREDICTIONS)
