"""Report of all routes, maintained incrementally from status feed batches."""

from pyspark.sql import DataFrame

from pushback.incremental.history import History
from pushback.incremental.totals import CorrectedTotals
from pushback.operators.reports import BY_ROUTE
from pushback.sources.lake import Dataset, Lake

ROUTE_REPORT = Dataset("curated", "corrected_route_report", "csv")

_TOTALS = CorrectedTotals(
    Dataset("state", "corrected_route_report"), BY_ROUTE.keys, BY_ROUTE.measures
)


def start(lake: Lake, history: History) -> None:
    """Write the initial route report from the baseline flights."""
    lake.write(ROUTE_REPORT, BY_ROUTE.from_totals(_TOTALS.start(lake, history)))


def apply(lake: Lake, messages: DataFrame, history: History) -> None:
    """Update the saved report. `history` is queried only for the flights corrected in this batch."""
    lake.write(
        ROUTE_REPORT, BY_ROUTE.from_totals(_TOTALS.apply(lake, messages, history))
    )
