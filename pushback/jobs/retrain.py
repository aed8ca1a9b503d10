"""Retraining job: refit on the corrected layer and promote the new model if it outperforms the saved one."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pushback.incremental import clean_layer
from pushback.jobs import score_timetable
from pushback.model.calibration import fit_calibration
from pushback.model.features import add_features
from pushback.model.log_odds import DelayModel
from pushback.model.metrics import OUTCOMES, evaluate
from pushback.model.store import load_model, save_model
from pushback.model.training import fit_and_tune, make_examples
from pushback.operators.lookup import semi_join, anti_join
from pushback.operators.splits import VALIDATION, filter_by_split
from pushback.parallel import map_concurrently
from pushback.sources.lake import Dataset, Lake
from pushback.sources.scratch import Store, workspace
from pushback.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

MODEL_TRIAL = Dataset("curated", "model_trial", "csv")
CURRENT, REFIT = "current", "refit"

_REPORT_SCHEMA = """model string, train_rows bigint, threshold double, tp bigint, fp bigint, fn bigint, tn bigint,
    balanced_accuracy double, is_live boolean, planned_delays bigint"""


def _select_holdout_flights(
    corrected: DataFrame, history: DataFrame, store: Store
) -> DataFrame:
    """Return the latest calendar month of feed flights missing from `history`. Only its id column is read."""
    feed_flights = store(corrected.filter("revision IS NOT NULL"))
    existing_ids = semi_join(
        history.select("flight_id"), feed_flights.select("flight_id")
    ).distinct()
    new_flights = anti_join(feed_flights, store(existing_ids))
    month_start = new_flights.selectExpr("trunc(max(fl_date), 'month')").first()[0]
    return store(new_flights.filter(F.col("fl_date") >= F.lit(month_start)))


def _is_better(candidate: Row, baseline: Row) -> bool:
    """Check for strictly higher balanced accuracy on the same flights. Return False if either class is missing."""
    delayed = candidate.tp + candidate.fn
    on_time = candidate.tn + candidate.fp
    return (candidate.tp - baseline.tp) * on_time + (
        candidate.tn - baseline.tn
    ) * delayed > 0


def _promote_model(
    lake: Lake, refit: DelayModel, examples: DataFrame, calibrate: bool
) -> None:
    """Save the refit as the live model, optionally calibrating it first.

    The refit already includes the feed. Recording its source makes incremental updates from the clean layer reject it.
    """
    if calibrate:
        refit = replace(
            refit,
            calibration=fit_calibration(
                refit.score(filter_by_split(examples, VALIDATION))
            ),
        )
    save_model(lake, refit, fitted_on=clean_layer.CORRECTED_FLIGHTS.name)


def run(lake: Lake, history: DataFrame, planned: DataFrame) -> DataFrame:
    """Compare the saved model with a refit, score the timetable with the better one, and return one row per model.

    The lake must contain a model and the corrected layer. `history` holds the raw flights the saved model was built
    from. The holdout set is the flights missing from `history`, in the latest month that has any; the refit uses all
    other flights. The saved model is kept on a tie, or if the holdout set lacks either class. A better refit replaces
    it in a single commit, so an interrupted run leaves one of the two intact, and a rerun refreshes the predictions.
    """
    corrected = clean_layer.read(lake)
    current = load_model(lake)
    with workspace() as store:
        holdout = _select_holdout_flights(corrected, history, store)
        examples = make_examples(anti_join(corrected, holdout.select("flight_id")))
        models = {CURRENT: current, REFIT: fit_and_tune(examples)}

        def evaluate_on_holdout(model: DelayModel) -> Row:
            return evaluate(model.predict(add_features(holdout))).first()

        metrics = dict(
            zip(
                models,
                map_concurrently(lake.spark, evaluate_on_holdout, models.values()),
            )
        )
        live_name = REFIT if _is_better(metrics[REFIT], metrics[CURRENT]) else CURRENT
        if live_name == REFIT:
            _promote_model(
                lake, models[REFIT], examples, calibrate=current.calibration is not None
            )
    planned_delays = (
        score_timetable.run(lake, planned).filter("predicted_delay = 1").count()
    )

    report = []
    for name, model in models.items():
        logger.info("Trial of the %s model: %s", name, metrics[name].asDict())
        metric_values = (
            metrics[name][metric] for metric in (*OUTCOMES, "balanced_accuracy")
        )
        serving_values = (True, planned_delays) if name == live_name else (False, None)
        report.append(
            (
                name,
                model.prior.flights,
                model.threshold,
                *metric_values,
                *serving_values,
            )
        )
    logger.info(
        "The %s model is in service, and predicts %d late departures",
        live_name,
        planned_delays,
    )
    lake.write(
        MODEL_TRIAL,
        create_literal_table(lake.spark, report, _REPORT_SCHEMA).coalesce(1),
    )
    return lake.read(MODEL_TRIAL)
