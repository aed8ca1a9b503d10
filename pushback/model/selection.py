"""Feature ablation, smoothing strength search and feature selection on the validation set, without refitting."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.numeric import to_fixed_point, log_loss
from pushback.model.features import count_by_feature_keys
from pushback.model.log_odds import DelayModel, contribution_column, key_weight
from pushback.model.ranking import ranking_quality
from pushback.model.regression import LinearFit, with_trial_value
from pushback.sources.scratch import materialized
from pushback.sources.tables import create_literal_table

STRENGTHS = (1, 10, 25, 50, 100, 250, 1000)

# Losses within this tolerance are treated as tied, because the summation order is non-deterministic.
_LOSS_TOLERANCE = 1e-12


def _evaluate_variants(
    scored: DataFrame, variants: Sequence, column_ddl: str
) -> DataFrame:
    """Compute `auc` and `log_loss` per variant, or null if it has no rows. `scored` has a 0-based `variant` index."""
    variant_names = create_literal_table(
        scored.sparkSession, enumerate(variants), f"variant int, {column_ddl}"
    )
    metrics = ranking_quality(scored, ["variant"], flights="flights").select(
        "variant", "auc", "log_loss"
    )
    return variant_names.join(metrics, "variant", "left").drop("variant")


def ablate_features(model: DelayModel, validation: DataFrame) -> DataFrame:
    """Evaluate the full model (`left_out` is 'none') and the model with each feature removed in turn."""
    removed_terms = ", ".join(
        [
            "0D",
            *(f"coalesce({contribution_column(name)}, 0D)" for name in model.features),
        ]
    )
    scored = (
        model.score(count_by_feature_keys(validation, model.features))
        .selectExpr(
            "flights",
            "is_delayed",
            "score",
            f"posexplode(array({removed_terms})) AS (variant, removed)",
        )
        .withColumn("score", F.expr("score - removed"))
    )
    return _evaluate_variants(scored, ["none", *model.features], "left_out string")


def search_strengths(
    model: DelayModel, validation: DataFrame, strengths: Sequence[int] = STRENGTHS
) -> DataFrame:
    """Evaluate each smoothing strength. `is_best` marks the highest AUC, breaking ties by lowest strength."""
    prior = model.prior
    contributions = F.array(
        *(key_weight(prior.rate, strength) - prior.log_odds for strength in strengths)
    )
    terms = [
        f"coalesce({contribution_column(name)}[variant], 0D)" for name in model.features
    ]
    scored = (
        model.counts.attach(
            count_by_feature_keys(validation, model.features),
            contributions,
            contribution_column("{}"),
        )
        .withColumn("variant", F.expr(f"explode(sequence(0, {len(strengths) - 1}))"))
        .withColumn("score", F.expr(" + ".join([f"{prior.log_odds!r}D", *terms])))
    )
    rank_window = Window.orderBy(to_fixed_point("auc", 9).desc_nulls_last(), "strength")
    metrics = _evaluate_variants(scored, strengths, "strength int")
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1)


def select_features(
    model: DelayModel, validation: DataFrame, min_gain: float = 1e-9
) -> DataFrame:
    """Run greedy forward feature selection on log loss, starting from the prior alone.

    Each step evaluates all remaining features in one pass. The search stops when no candidate reduces the loss
    by more than `min_gain`.
    """
    prior_log_odds = model.prior.log_odds
    input_cols = {name: contribution_column(name) for name in sorted(model.features)}
    flights = F.col("flights")
    total_flights = F.sum("flights")
    mean_losses = [
        F.sum(flights * log_loss(f"score + {term}", "is_delayed")) / total_flights
        for term in ("0", *input_cols.values())
    ]

    def compute_losses(
        df: DataFrame, selected: list[str]
    ) -> tuple[float | None, dict[str, float]]:
        """Return the loss of the selected features and the loss after adding each remaining feature."""
        trial = LinearFit(
            prior_log_odds,
            {column: name in selected for name, column in input_cols.items()},
        )
        current_loss, *candidate_losses = (
            with_trial_value(df, "score", trial).agg(*mean_losses).first()
        )
        return current_loss, {
            name: loss
            for name, loss in zip(input_cols, candidate_losses)
            if name not in selected
        }

    def forward_select(df: DataFrame) -> Iterator[tuple]:
        selected = []
        loss, candidates = compute_losses(df, selected)
        if loss is None:
            return
        yield 0, None, loss
        while candidates and loss - (best_loss := min(candidates.values())) > min_gain:
            selected.append(
                next(
                    name
                    for name, new_loss in candidates.items()
                    if new_loss <= best_loss + _LOSS_TOLERANCE
                )
            )
            loss, candidates = compute_losses(df, selected)
            yield len(selected), selected[-1], loss

    inputs = model.regression_inputs(count_by_feature_keys(validation, model.features))
    with materialized(
        inputs.select("flights", "is_delayed", *input_cols.values())
    ) as df:
        return create_literal_table(
            validation.sparkSession,
            forward_select(df),
            "step int, feature string, log_loss double",
        )
