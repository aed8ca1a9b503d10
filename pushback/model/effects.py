"""Adjusted mean delays by airline, airport and hour, each controlling for the other two factors.

The departure delay is modelled as the overall mean plus one effect per factor, with a ridge penalty. The
normal equations need only the flight count and total delay minutes per level, and the co-occurrence count
per pair of levels, so the flights are aggregated once.
"""

from contextlib import ExitStack
from itertools import permutations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pushback.operators.grouping import sum_by
from pushback.sources.scratch import materialize, materialized, workspace

FACTORS = {"airline": "airline_code", "origin": "origin", "hour": "dep_hour"}

_TOLERANCE = 1e-12


def _apply_preconditioned_matrix(
    state: DataFrame, cooccurrences: DataFrame, observation: Observation
) -> DataFrame:
    """Add `image`, the system matrix times the preconditioned residual, and observe the solver's two inner products."""
    state = state.withColumn("scaled", F.expr("residual / diagonal"))
    off_diagonal = cooccurrences.join(
        state.selectExpr("term AS other", "scaled"), "other"
    )
    return (
        state.join(
            sum_by(off_diagonal, ["term"], {"image": "flights * scaled"}), "term"
        )
        .withColumn("image", F.expr("image + diagonal * scaled"))
        .observe(
            observation,
            F.expr("sum(scaled * residual) AS error"),
            F.expr("sum(scaled * image) AS curvature"),
        )
    )


def _solve_conjugate_gradient(
    equations: DataFrame, cooccurrences: DataFrame
) -> DataFrame:
    """Solve the equations by Jacobi-preconditioned conjugate gradient, storing each vector as a DataFrame column.

    The Chronopoulos and Gear (1989) variant needs a single pass per iteration. The penalty makes the matrix positive
    definite, so the solver always converges. Each iteration's table is deleted once the next is materialized.
    """
    zero_columns = ("0D AS effect", "0D AS direction", "0D AS change")
    state = equations.selectExpr(
        "term", "diagonal", "excess AS residual", *zero_columns
    )
    errors, step_size = [], 1.0
    with ExitStack() as cleanup_stack:
        while True:
            observation = Observation()
            with cleanup_stack.pop_all():
                state = cleanup_stack.enter_context(
                    materialized(
                        _apply_preconditioned_matrix(state, cooccurrences, observation)
                    )
                )
            errors.append(observation.get["error"])
            if not errors[-1] > errors[0] * _TOLERANCE**2:
                return materialize(state.select("term", "effect"))
            beta = errors[-1] / errors[-2] if len(errors) > 1 else 0.0
            step_size = errors[-1] / (
                observation.get["curvature"] - beta * errors[-1] / step_size
            )
            direction, change = (
                f"(scaled + {beta!r}D * direction)",
                f"(image + {beta!r}D * change)",
            )
            state = state.selectExpr(
                "term",
                "diagonal",
                f"residual - {step_size!r}D * {change} AS residual",
                f"effect + {step_size!r}D * {direction} AS effect",
                f"{direction} AS direction",
                f"{change} AS change",
            )


def adjusted_delays(flights: DataFrame, penalty: float = 50.0) -> DataFrame:
    """Compute `raw_delay` and `adjusted_delay` per `factor` and `level` from cleaned flights with feature columns."""
    measure_cols = ["flights", "minutes"]
    terms = {
        name: f"concat_ws('=', {name!r}, string({column}))"
        for name, column in FACTORS.items()
    }
    level_exprs = ", ".join(
        f"{name!r}, string({column}), {terms[name]}" for name, column in FACTORS.items()
    )
    pair_exprs = [", ".join(pair) for pair in permutations(terms.values(), 2)]
    with workspace() as store:
        cells = store(
            sum_by(
                flights,
                list(FACTORS.values()),
                {"flights": "1", "minutes": "dep_delay"},
            )
        )
        by_level = cells.selectExpr(
            f"stack({len(FACTORS)}, {level_exprs}) AS (factor, level, term)",
            *measure_cols,
        )
        levels = materialize(
            sum_by(by_level, ["factor", "level", "term"], measure_cols)
        )
        by_pair = cells.selectExpr(
            f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (term, other)",
            "flights",
        )
        cooccurrences = store(sum_by(by_pair, ["term", "other"], ["flights"]))

        level_count, mean = levels.selectExpr(
            "count(*)", "coalesce(sum(minutes) / sum(flights), 0D)"
        ).first()
        equations = levels.withColumns(
            {
                "diagonal": F.col("flights") + penalty,
                "excess": F.col("minutes") - mean * F.col("flights"),
            }
        )
        effects = (
            _solve_conjugate_gradient(equations, cooccurrences)
            if level_count
            else levels.selectExpr("term", "0D AS effect")
        )
    return levels.join(effects, "term").select(
        "factor",
        "level",
        F.expr("flights AS total_flights"),
        F.expr("minutes / flights AS raw_delay"),
        (mean + F.col("effect")).alias("adjusted_delay"),
    )
