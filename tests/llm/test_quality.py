from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from aisleflow.llm import queries
from aisleflow.llm.quality import (
    class_moments,
    fit_quality_model,
    filter_by_quality,
    model_from_moments,
    score_quality,
)
from aisleflow.llm.text_statistics import FEATURE_NAMES, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    get_fold,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_archive_path

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int64()})


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_recall_is_high_for_both_classes(spark, scale):
    corpus = get_archive_path(scale)
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus).collect()
    }
    assert all(
        row.held_out == (get_fold(doc_id, 5) == 0) for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labeled_rows = [
        (scores[doc_id], label)
        for doc_id, label in read_table_rows(corpus, "labels", "doc_id", "quality")
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == target_class
                    for row, label in labeled_rows
                    if row.held_out and label == target_class
                ]
            )
            >= 0.95
        )


def test_training_labels_exclude_held_out_fold(spark, corpus):
    assert all(
        get_fold(row.doc_id, 5)
        for row in queries.training_labels(spark, corpus).collect()
    )


def test_scores_match_regularized_discriminant_analysis_formula():
    rng = np.random.default_rng(0)
    features = np.concatenate([rng.normal(1, 3, (30, 3)), rng.normal(0, 1, (70, 3))])
    labels = np.repeat([0, 1], [30, 70])
    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled = 0.3 * class_covariances[0] + 0.7 * class_covariances[1]
    diagonal = np.diag(features.var(axis=0) + 1e-4)

    def compute_density(label: int) -> np.ndarray:
        covariance = (
            0.9 * (0.8 * class_covariances[label] + 0.2 * pooled) + 0.1 * diagonal
        )
        centered = features - features[labels == label].mean(axis=0)
        return (
            np.exp(-(centered @ np.linalg.inv(covariance) * centered).sum(1) / 2)
            / np.linalg.det(covariance) ** 0.5
        )

    model = model_from_moments(
        class_moments(features, labels), pooling=0.2, shrinkage=0.1
    )
    assert model.probabilities(features) == pytest.approx(
        71 * compute_density(1) / (71 * compute_density(1) + 31 * compute_density(0))
    )


def test_text_statistics_match_manual_counts_regardless_of_batch_position():
    text = "Go go!\n\nGo go!\nat 10."
    features = dict(zip(FEATURE_NAMES, text_statistics(pa.array([text]))[0]))
    ratios = {name: math.sin(value) ** 2 for name, value in features.items()}
    assert [
        ratios[name] * 121 for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([2, 2, 2])
    assert [
        ratios[f"{kind}_words"] * 26 for kind in ("repeated", "stuttered")
    ] == pytest.approx([2, 0])
    assert (
        ratios["commonest_word"] * 26,
        ratios["repeated_lines"] * 5,
    ) == pytest.approx((2, 1))
    batch_features = text_statistics(pa.array([*EDGE_CASE_TEXTS * 8, text, None])[1:])
    assert np.isfinite(batch_features).all() and list(batch_features[-2]) == list(
        features.values()
    )


def test_handles_edge_case_labels_and_rows(spark, as_if_large):
    good_texts = [generate_text(seed, 50) for seed in range(5)]
    bad_texts = [f"{seed} BUY!!! NOW$$$ " * 20 for seed in range(5)]
    labels = [
        *((n, int(n < 5)) for n in range(10)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, good_texts + bad_texts)),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert model.prior_log_odds == 0
    input_df = with_conflicting_columns(
        create_df(
            spark,
            [
                (None, good_texts[0]),
                (1, good_texts[1]),
                (1, good_texts[1]),
                (2, bad_texts[0]),
            ],
        )
    )
    assert_same_rows(
        filter_by_quality(input_df, model).select("doc_id"), [(None,), (1,), (1,)]
    )
    assert_preserves_conflicting_columns(
        score_quality(input_df.withColumn("score", lit("old")), model)
    )
    null_row, empty_row = score_quality(documents(spark, [None, ""]), model).collect()
    assert null_row.score == empty_row.score and 0 <= null_row.score <= 1


def test_falls_back_to_smoothed_prior_when_a_class_has_no_examples(spark):
    input_df = documents(spark, ["a", None])
    for labels, prior in (([], 0.5), ([(0, 1)], 2 / 3)):
        model = fit_quality_model(input_df, create_df(spark, labels, LABEL_SCHEMA))
        assert_same_rows(
            score_quality(input_df, model).select("score", "predicted"),
            [(prior, 1)] * 2,
        )
    assert score_quality(documents(spark, []), model).collect() == []
