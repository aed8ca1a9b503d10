"""Aggregate multiple grouping sets in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each grouping name to its key columns.
Groupings = Mapping[str, Sequence[str]]
# Maps each measure name to the SQL expression to sum.
Measures = Mapping[str, str]

DELAY_COUNT_MEASURES = {"flights": "1", "delayed_flights": "is_delayed"}


def get_key_columns(groupings: Groupings) -> list[str]:
    """Return the distinct key columns of all groupings, in order of first use."""
    return list(dict.fromkeys(column for keys in groupings.values() for column in keys))


def sum_by(
    df: DataFrame, keys: Sequence[str], measures: Measures | Sequence[str]
) -> DataFrame:
    """Sum each measure per key. Measures given only by name refer to columns of `df`."""
    if not isinstance(measures, Mapping):
        measures = {name: name for name in measures}
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    )


def _find_covering_key_sets(groupings: Groupings) -> dict[frozenset[str], list[str]]:
    """Map each maximal key set (one that no other contains) to the groupings to roll up from it."""
    key_sets = [frozenset(keys) for keys in groupings.values()]
    maximal_sets = [
        keys for keys in key_sets if not any(keys < other for other in key_sets)
    ]
    covering_sets = {keys: [] for keys in maximal_sets}
    for name, keys in zip(groupings, key_sets):
        covering_sets[
            min((candidate for candidate in maximal_sets if keys <= candidate), key=len)
        ].append(name)
    return covering_sets


def aggregate_finest_grain(
    df: DataFrame, groupings: Groupings, measures: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by the maximal key sets, as the first step of `aggregate_grouping_sets`.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    columns = get_key_columns(groupings)
    key_sets = [
        [*by, *(column for column in columns if column in keys)]
        for keys in _find_covering_key_sets(groupings)
    ]
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    return df.groupingSets(key_sets, *by, *columns).agg(
        F.expr("grouping_id() AS key_set"), *sums
    )


def roll_up(
    base_totals: DataFrame,
    groupings: Groupings,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll up `aggregate_finest_grain` output to every grouping, as the second step of `aggregate_grouping_sets`."""
    columns = get_key_columns(groupings)
    covering_sets = _find_covering_key_sets(groupings)

    def get_grouping_id(keys: frozenset[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )

    def mask_unused_key(column: str) -> str:
        grouping_names = ", ".join(
            repr(name) for name, keys in groupings.items() if column in keys
        )
        return f"if(feature IN ({grouping_names}), {column}, NULL) AS {column}"

    when_clauses = " ".join(
        f"WHEN {get_grouping_id(keys)} THEN array({', '.join(map(repr, names))})"
        for keys, names in covering_sets.items()
    )
    exploded = base_totals.selectExpr(
        f"explode(CASE key_set {when_clauses} END) AS feature", *by, *columns, *measures
    )
    if len(covering_sets) == len(groupings):
        return exploded
    masked = exploded.selectExpr(
        "feature", *by, *map(mask_unused_key, columns), *measures
    )
    return sum_by(masked, ["feature", *by, *columns], list(measures))


def aggregate_grouping_sets(
    df: DataFrame, groupings: Groupings, measures: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures for every key of every grouping, within each value of the `by` columns.

    The result has the grouping's name as `feature`, the `by` columns, all key columns (null outside the
    grouping) and the totals. Null is a valid key. Only the finest-grain groupings are computed from the input
    rows; the rest are rolled up from those totals. Both steps use partial aggregation before the shuffle, so hot
    keys such as busy airports don't cause skew.
    """
    return roll_up(
        aggregate_finest_grain(df, groupings, measures, by), groupings, measures, by
    )
