import numpy as np
import pytest

from pushback.errors import IncompleteDatasetError
from pushback.llm.label_model import LabelModel
from pushback.llm.labellers import ABSTAIN, CLEAN, JUNK, LABELLERS, apply_labellers
from pushback.llm.quality import QualityModel, drop_low_quality
from pushback.llm.words import NON_SPACE, Words
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_corrupted_text,
    make_numbered_documents,
    prose,
)

CLEAN_TEXTS = [prose(5 + seed, seed) for seed in range(300)]
JUNK_TEXTS = [generate_corrupted_text(40 + seed, seed) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return QualityModel.fit(
        make_numbered_documents(spark, CLEAN_TEXTS + JUNK_TEXTS), max_training_docs=250
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    clean_accuracy = np.array([0.99, 0.9, 0.8, 0.95, 0.7])
    junk_accuracy = np.array([0.6, 0.9, 0.8, 0.4, 0.7])
    is_clean = rng.random((100_000, 1)) < 0.75
    is_correct = rng.random((100_000, 5)) < np.where(
        is_clean, clean_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random((100_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_clean, CLEAN, JUNK),
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.clean_share == pytest.approx(0.75, abs=0.01)
    assert label_model.accuracy_on_clean == pytest.approx(clean_accuracy, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.02)


def test_label_model_distinguishes_rare_junk_class_from_false_positives():
    clean = [CLEAN] * 8
    false_positive = [JUNK] + [CLEAN] * 7
    garbled = [JUNK] * 6 + [CLEAN] * 2
    repetitive = [CLEAN] * 6 + [JUNK] * 2
    votes = np.array([clean, false_positive, garbled, repetitive])
    counts = np.array([8600, 20, 1200, 180])
    assert (
        LabelModel.fit(votes, counts, max_kinds=1).posterior(votes) > 0.5
    ).tolist() == [True, True, False, True]
    assert (LabelModel.fit(votes, counts).posterior(votes) > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_votes_are_independent_of_other_texts_in_batch():
    texts = [
        text.encode()
        for text in [
            "",
            "a",
            *JUNK_TEXTS[:4],
            JUNK_TEXTS[3],
            "b b",
            CLEAN_TEXTS[80],
            "",
        ]
    ]
    unbatched_votes = [
        apply_labellers(Words([text], NON_SPACE), LABELLERS)[0].tolist()
        for text in texts
    ]
    assert (
        apply_labellers(Words(texts, NON_SPACE), LABELLERS).tolist() == unbatched_votes
    )


def test_classifies_unseen_texts_correctly(model):
    assert (
        model.probabilities(
            [prose(4 + seed, 1000 + seed).encode() for seed in range(200)]
        ).min()
        > 0.5
    )
    assert (
        model.probabilities(
            [
                generate_corrupted_text(45 + seed, 1000 + seed).encode()
                for seed in range(100)
            ]
        ).max()
        < 0.5
    )


def test_long_text_is_scored_in_full_and_blank_text_scores_zero(spark, model):
    texts = [
        prose(30_000, 1),
        prose(2000, 1) + " " + generate_corrupted_text(30_000, 4),
        None,
        "",
        " \n",
    ]
    scored_rows = collect_by_doc_id(
        model.score(make_numbered_documents(spark, texts)), "quality_score", "kept"
    )
    assert [is_kept for _, is_kept in scored_rows] == [True, False, False, False, False]
    assert [score for score, _ in scored_rows[2:]] == [0, 0, 0]


def test_fit_is_independent_of_row_order_ids_and_partitioning(spark, model):
    reordered_df = make_numbered_documents(
        spark, JUNK_TEXTS + CLEAN_TEXTS[::-1]
    ).repartition(3)
    assert np.array_equal(
        QualityModel.fit(reordered_df, max_training_docs=250).weights, model.weights
    )


def test_saved_model_preserves_scores_and_cannot_be_overwritten(spark, model, tmp_path):
    path = str(tmp_path / "quality.json")
    texts = [text.encode() for text in CLEAN_TEXTS[::30] + JUNK_TEXTS[:4]]
    with pytest.raises(IncompleteDatasetError):
        QualityModel.load(spark, path)
    model.save(spark, path)
    loaded_model = QualityModel.load(spark, path)
    assert np.array_equal(loaded_model.probabilities(texts), model.probabilities(texts))
    assert np.array_equal(
        loaded_model.label_model.accuracy_on_junk, model.label_model.accuracy_on_junk
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_clean_corpus_retains_all_documents(spark):
    assert drop_low_quality(make_numbered_documents(spark, CLEAN_TEXTS)).count() == len(
        CLEAN_TEXTS
    )


def test_retains_clean_documents_when_junk_is_heavily_duplicated(spark):
    filtered_df = drop_low_quality(
        make_numbered_documents(spark, CLEAN_TEXTS + JUNK_TEXTS + JUNK_TEXTS[:1] * 400)
    )
    assert collect_by_doc_id(filtered_df, "text") == [(text,) for text in CLEAN_TEXTS]
