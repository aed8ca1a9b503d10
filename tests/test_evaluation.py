"""Tests for thresholds, confusion counts and ranking metrics on synthetic scores."""

import math
import random

import pytest

from pushback.model import ranking
from pushback.model.log_odds import predict
from pushback.sources.tables import create_literal_table
from tests.rows import values

ALTERNATING_LABEL_ROWS = [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)]


def make_scores_df(spark, rows):
    return create_literal_table(spark, rows, "score double, is_delayed int")


def random_scores(count):
    """Generate (score, label) rows, about a third of which are tied on one score."""
    rng = random.Random(5)
    scores = [
        rng.choice([0.25, rng.gauss(0, 1), round(rng.gauss(0, 0.02), 3)])
        for _ in range(count)
    ]
    return [(score, int(rng.gauss(score, 1) > 0.5)) for score in scores]


def test_auc_and_log_loss_match_reference(spark):
    rows = random_scores(600)
    delayed, on_time = (
        [round(score, 6) for score, label in rows if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in delayed
        for negative in on_time
    )
    log_loss = sum(
        math.log1p(math.exp(-score if label else score)) for score, label in rows
    ) / len(rows)
    grouped_rows = [("mixed", *row) for row in rows] + [("one class", -900.0, 1)]

    df = create_literal_table(
        spark, grouped_rows, "kind string, score double, is_delayed int"
    )
    mixed, one_class = values(
        ranking.ranking_quality(df, ["kind"]).orderBy("kind"), "auc", "log_loss"
    )

    assert mixed == pytest.approx(
        (u_statistic / len(delayed) / len(on_time), log_loss), rel=1e-12
    )
    assert one_class == (None, 900.0)


@pytest.mark.parametrize("copies", [3, 40])
def test_duplicate_flights_are_distributed_across_deciles(spark, copies):
    rows = [(5, 2.0, 0), (1, 1.0, 0)] + [(2, 1.0, 1)] * copies + [(3, 1.0, 0)]
    labels_by_decile = {}
    for position, (_, _, label) in enumerate(rows):
        labels_by_decile.setdefault(10 * position // len(rows) + 1, []).append(label)

    lift_df = ranking.decile_lift(
        create_literal_table(
            spark, reversed(rows), "flight_id bigint, score double, is_delayed int"
        )
    )

    expected = [
        (decile, len(labels), sum(labels))
        for decile, labels in labels_by_decile.items()
    ]
    assert sorted(values(lift_df, "decile", "flights", "delayed_flights")) == expected
