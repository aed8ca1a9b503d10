"""Model features, all available as soon as a flight is scheduled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.functions.flight import departure_hour, distance_bucket
from pushback.operators.grouping import Groupings, get_key_columns, sum_by

# The twelve features and their key columns, in the order they are summed during scoring.
FEATURES = {
    "airline": ("airline_code",),
    "route": ("origin", "dest"),
    "hour": ("dep_hour",),
    "month": ("fl_month",),
    "dow": ("fl_dow",),
    "dist": ("dist_bucket",),
    "origin": ("origin",),
    "dest": ("dest",),
    "airline_hour": ("airline_code", "dep_hour"),
    "origin_hour": ("origin", "dep_hour"),
    "route_month": ("origin", "dest", "fl_month"),
    "airline_dow": ("airline_code", "fl_dow"),
}


def add_features(flights: DataFrame) -> DataFrame:
    """Add departure hour, month, day of week (Sunday is 1) and distance bucket columns. Nulls propagate."""
    return flights.withColumns(
        {
            "dep_hour": departure_hour("crs_dep_time"),
            "fl_month": F.month("fl_date"),
            "fl_dow": F.dayofweek("fl_date"),
            "dist_bucket": distance_bucket("distance"),
        }
    )


def count_by_feature_keys(
    flights: DataFrame, features: Groupings = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Count `flights` per label and combination of feature keys.

    Flights with the same keys are indistinguishable to a model. Evaluations run on these aggregated rows, so they
    scale with the size of the route network rather than the length of the history.
    """
    return sum_by(
        flights, [*by, *get_key_columns(features), "is_delayed"], {"flights": "1"}
    )
