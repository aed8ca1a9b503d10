"""Rates, rounding and log-odds arithmetic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushback.functions import ColumnOrName, as_column


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round to two decimal places for reporting, using HALF_UP on the decimal representation."""
    return F.round(value, 2)


def to_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Scale by 10^decimals and round to the nearest integer, to compare doubles without floating-point noise."""
    return F.rint(as_column(value) * 10**decimals).cast("bigint")


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator * 100`. The order of operations affects how some ties are rounded later."""
    return F.try_divide(numerator, denominator) * 100


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def exact_product(left: str, right: str) -> Column:
    """Multiply two SQL count expressions as decimals, since billions of rows would overflow a bigint product."""
    return F.expr(f"CAST({left} AS DECIMAL(18)) * CAST({right} AS DECIMAL(18))")


def smoothed_mean(
    total: ColumnOrName,
    count: ColumnOrName,
    prior: Column | float,
    prior_weight: Column | float,
) -> Column:
    """Return the m-estimate: `total / count` smoothed toward `prior` with `prior_weight` pseudo-observations."""
    return (as_column(total) + prior * prior_weight) / (as_column(count) + prior_weight)


def logit(probability: ColumnOrName) -> Column:
    """Convert a probability to log-odds, using the natural logarithm."""
    probability = as_column(probability)
    return F.ln(probability / (1 - probability))


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(F.negative(log_odds)))


def log_loss(log_odds: str, label: str) -> Column:
    """Compute the negative log-likelihood of a 0/1 label without overflow. Both arguments are SQL expressions."""
    negative_margin = f"((1 - 2 * {label}) * ({log_odds}))"
    return F.expr(
        f"greatest({negative_margin}, 0D) + log1p(exp(-abs({negative_margin})))"
    )


def linear_combination(intercept: float, coefficients: Mapping[str, float]) -> Column:
    """Return `intercept` plus the weighted sum of the named columns, adding terms in the given order."""
    terms = [
        f"{float(coefficient)!r}D * {name}"
        for name, coefficient in coefficients.items()
    ]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))
