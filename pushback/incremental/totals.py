"""Incremental per-key sums, maintained by adding new records and retracting superseded ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pushback.incremental.history import History
from pushback.incremental.records import upsert_messages, build_signed_changes
from pushback.operators.grouping import Measures, sum_by
from pushback.sources.lake import Dataset, Lake

_TOTALS = "totals"


def signed_measures(measures: Measures) -> Measures:
    """Multiply each measure expression by the row's `sign`."""
    return {name: f"sign * ({expr})" for name, expr in measures.items()}


def merge_totals(totals: DataFrame, deltas: DataFrame, measures: Measures) -> DataFrame:
    """Add `deltas` to `totals` by key, keeping only keys with a positive `flights` count."""
    keys = [name for name in deltas.columns if name not in measures]
    return sum_by(totals.unionByName(deltas), keys, list(measures)).filter(
        "flights > 0"
    )


@dataclass(frozen=True)
class CorrectedTotals:
    """Per-key sums of `measures` over clean flights, persisted in `state`. `measures` must include `flights`."""

    state: Dataset
    keys: Sequence[str]
    measures: Measures

    def start(self, lake: Lake, history: History) -> DataFrame:
        """Reinitialize the state from the baseline flights and return their totals."""
        tables = lake.table_set(self.state)
        tables.start_over(history.version)
        tables.write(_TOTALS, sum_by(history.flights, self.keys, self.measures))
        tables.commit()
        return tables.read(_TOTALS)

    def apply(
        self, lake: Lake, messages: DataFrame, history: History | None = None
    ) -> DataFrame:
        """Apply a batch and return the updated totals. Without the `history` passed to `start`, totals start empty."""
        tables = lake.table_set(self.state)
        previous_totals = tables.read(_TOTALS) if history or _TOTALS in tables else None
        if history:
            history.require_source_of(tables)
        changes = build_signed_changes(upsert_messages(tables, messages), history)
        deltas = sum_by(changes, self.keys, signed_measures(self.measures))
        tables.write(
            _TOTALS,
            (
                deltas
                if previous_totals is None
                else merge_totals(previous_totals, deltas, self.measures)
            ),
        )
        tables.commit()
        return tables.read(_TOTALS)
