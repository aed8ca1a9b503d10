"""Incremental model weight updates, equivalent to a full refit on the corrected flights."""

from dataclasses import replace

from pyspark.sql import DataFrame

from pushback.incremental.history import History
from pushback.incremental.records import upsert_messages, build_signed_changes
from pushback.incremental.totals import merge_totals, signed_measures
from pushback.model.store import DELAY_MODEL, read_model, write_model
from pushback.model.training import make_examples
from pushback.operators.grouping import DELAY_COUNT_MEASURES, aggregate_grouping_sets
from pushback.operators.lookup import KeyTotals
from pushback.operators.splits import TRAIN, filter_by_split
from pushback.sources.lake import Lake
from pushback.sources.scratch import materialized


def apply(lake: Lake, messages: DataFrame, history: History) -> None:
    """Update the saved model from a batch of messages, using only flights in the training split.

    `history` holds the clean flights the model was fitted on and is queried only for the flights corrected in this
    batch. The prior is also updated, so every weight changes. The threshold and calibration are unchanged.
    """
    tables = lake.table_set(DELAY_MODEL)
    model = read_model(tables)
    history.require_source_of(tables)
    changes = filter_by_split(
        make_examples(build_signed_changes(upsert_messages(tables, messages), history)),
        TRAIN,
    )
    deltas = aggregate_grouping_sets(
        changes, model.features, signed_measures(DELAY_COUNT_MEASURES)
    )
    with materialized(
        merge_totals(model.counts.table, deltas, DELAY_COUNT_MEASURES)
    ) as counts:
        updated_model = replace(
            model,
            counts=KeyTotals.measure(
                counts, model.features, list(DELAY_COUNT_MEASURES)
            ),
        )
        updated_model.prior.require_both_classes()
        write_model(tables, updated_model)
    tables.commit()
