from dataclasses import replace

import pytest

from pushback.errors import UntrainableError
from pushback.model.features import FEATURES, add_features
from pushback.model.key_statistics import estimate_key_counts, key_coverage
from pushback.model.log_odds import fit
from pushback.operators.cleaning import clean
from pushback.settings import BROADCAST_BYTES
from pushback.sources.tables import create_literal_table
from tests.rows import flights, random_flights, values

TWO_FEATURES = {"first": ["a"], "second": ["b"]}


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        ("X", "U", 1),
        ("X", "V", 1),
        *[("X", "V", 0)] * 2,
        (None, "U", 0),
        *[(None, "V", 0)] * 3,
    ]
    return create_literal_table(spark, rows, "a string, b string, is_delayed int")


@pytest.fixture(scope="module")
def unscored(spark):
    return create_literal_table(
        spark,
        [(1, "X", "U"), (2, "X", "new"), (3, None, "new")],
        "id int, a string, b string",
    )


def test_fit_smooths_weights_toward_prior_and_includes_null_keys(train):
    model = fit(train, TWO_FEATURES)
    weights = {
        (row.feature, row.a or row.b): row.weight for row in model.weights().collect()
    }
    assert model.prior.log_odds == pytest.approx(-1.098612, abs=1e-6)
    assert weights == pytest.approx(
        {
            ("first", "X"): -1.002152,
            ("first", None): -1.199965,
            ("second", "U"): -1.047969,
            ("second", "V"): -1.146814,
        },
        abs=1e-6,
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_unseen_and_null_keys_do_not_contribute_to_score(
    train, unscored, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    model = fit(train, TWO_FEATURES)
    scored_df = (
        model.score(unscored)
        .withColumn("unknown", model.unknown_features())
        .orderBy("id")
    )
    assert values(scored_df, "score", "unknown") == [
        (pytest.approx(-0.951508, abs=1e-6), 0),
        (pytest.approx(-1.002152, abs=1e-6), 1),
        (model.prior.log_odds, 2),
    ]


@pytest.mark.parametrize("rows", ["is_delayed = 0", "is_delayed = 1", "false"])
def test_training_requires_both_classes(train, rows):
    with pytest.raises(UntrainableError, match="both delayed and on-time"):
        fit(train.filter(rows), TWO_FEATURES)


def test_key_cardinality_estimates_are_close_to_exact_counts(spark):
    many_airports = [{"origin": f"P{i}"} for i in range(5000)]
    df = add_features(clean(flights(spark, *random_flights(500), *many_airports)))
    rows = df.collect()
    estimates = estimate_key_counts(df).collect()

    assert len(estimates) == len(FEATURES) * len(["2023", "2024", "all"])
    for feature, period, total_flights, estimate in estimates:
        period_rows = [
            row
            for row in rows
            if period in ("all", row.fl_date and str(row.fl_date.year))
        ]
        exact_count = len(
            {tuple(row[column] for column in FEATURES[feature]) for row in period_rows}
        )
        assert total_flights == len(period_rows)
        assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_coverage_lists_every_feature_even_without_planned_flights(train):
    assert sorted(values(key_coverage(train, train.limit(0), TWO_FEATURES))) == [
        ("first", 0, 0, 0, 0, 0),
        ("second", 0, 0, 0, 0, 0),
    ]
