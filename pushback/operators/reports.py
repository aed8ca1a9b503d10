"""Delay reports: counts and rounded means of clean flights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.functions.numeric import percentage, round_two_decimals
from pushback.operators.grouping import (
    DELAY_COUNT_MEASURES,
    Measures,
    sum_by,
    aggregate_grouping_sets,
)
from pushback.operators.ordering import top_n
from pushback.schema import ROUTE_KEYS
from pushback.sources.scratch import materialize

TOP_COUNT = 10

# All metrics derive from these additive measures, so reports can share a scan and update from streams and corrections.
DELAY_MEASURES = {
    **DELAY_COUNT_MEASURES,
    "dep_minutes": "dep_delay",
    "arr_minutes": "arr_delay",
}

# Supported report metrics, each identified by its underlying measure.
COUNT = "flights"
DELAY_RATE = "delayed_flights"
MEAN_DEPARTURE_DELAY = "dep_minutes"
MEAN_ARRIVAL_DELAY = "arr_minutes"


def build_metric_expr(metric: str) -> Column:
    """Build a report metric as an expression over the summed `DELAY_MEASURES`. Rates are percentages."""
    if metric == COUNT:
        return F.col(COUNT)
    return round_two_decimals(
        percentage(metric, COUNT)
        if metric == DELAY_RATE
        else F.try_divide(metric, COUNT)
    )


@dataclass(frozen=True)
class Report:
    """A report of metrics per grouping key, sorted by `highest_first` descending, if given, and then by key."""

    keys: Sequence[str]
    figures: Mapping[str, str]
    highest_first: str | None = None
    limit: int | None = None

    @property
    def measures(self) -> Measures:
        return {name: DELAY_MEASURES[name] for name in (COUNT, *self.figures.values())}

    @property
    def order(self) -> list[Column | str]:
        return (
            [F.desc(self.highest_first), *self.keys]
            if self.highest_first
            else list(self.keys)
        )

    def totals(self, flights: DataFrame) -> DataFrame:
        """Sum the report's measures by its grouping keys."""
        return sum_by(flights, self.keys, self.measures)

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Build the sorted report from pre-aggregated totals per key."""
        report_df = totals.select(
            *self.keys,
            *(
                build_metric_expr(metric).alias(name)
                for name, metric in self.figures.items()
            ),
        )
        return (
            report_df.orderBy(*self.order)
            if self.limit is None
            else top_n(report_df, self.order, self.limit)
        )

    def compute(self, flights: DataFrame) -> DataFrame:
        """Aggregate the flights and return the sorted report."""
        return self.from_totals(self.totals(flights))


_MEAN_AND_COUNT_METRICS = {
    "avg_delay_min": MEAN_DEPARTURE_DELAY,
    "total_flights": COUNT,
}

BY_AIRLINE = Report(
    ["airline_code"],
    {
        "avg_dep_delay_min": MEAN_DEPARTURE_DELAY,
        "avg_arr_delay_min": MEAN_ARRIVAL_DELAY,
        "total_flights": COUNT,
    },
    highest_first="avg_dep_delay_min",
)
BY_ROUTE = Report(ROUTE_KEYS, _MEAN_AND_COUNT_METRICS, highest_first="avg_delay_min")
TOP_ROUTES = replace(BY_ROUTE, limit=TOP_COUNT)
BY_MONTH = Report(["month"], _MEAN_AND_COUNT_METRICS)
BY_CAUSE = Report(
    ["delay_cause"],
    {"total_flights": COUNT, "avg_delay_min": MEAN_DEPARTURE_DELAY},
    highest_first="total_flights",
)
MONTHLY_SUMMARY = Report(
    ["month"],
    {
        "avg_dep_delay": MEAN_DEPARTURE_DELAY,
        "avg_arr_delay": MEAN_ARRIVAL_DELAY,
        "total_flights": COUNT,
    },
)


def build_reports_from_totals(
    totals: DataFrame, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Build reports from `aggregate_grouping_sets` output, which must have a grouping set named after each report."""
    return {
        name: report.from_totals(totals.filter(f"feature = {name!r}"))
        for name, report in reports.items()
    }


def compute_reports(
    flights: DataFrame, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Compute multiple reports in a single scan of the flights."""
    grouping_sets = {name: report.keys for name, report in reports.items()}
    measures = {
        name: expr
        for report in reports.values()
        for name, expr in report.measures.items()
    }
    return build_reports_from_totals(
        materialize(aggregate_grouping_sets(flights, grouping_sets, measures)), reports
    )
