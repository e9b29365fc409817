import zlib

import numpy as np
import pytest

from tallyline.llm.quality_classifier import (
    FEATURES,
    add_features,
    fit_discriminant,
    score_quality,
)
from tallyline.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, table_rows

EXAMPLES_SCHEMA = "features array<double>, label int"


def test_model_matches_regularized_gaussian_class_densities(spark):
    rng = np.random.default_rng(0)
    num_features = len(FEATURES)
    mixing_matrix = rng.normal(size=(num_features, num_features)) / 3
    class_samples = [
        rng.normal(size=(60, num_features)) @ mixing_matrix,
        rng.normal(0.3, size=(140, num_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(class_samples)
        for point in points
    ]
    invalid_rows = [([9.0] * num_features, None), ([9.0] * num_features, 2), (None, 1)]
    model = fit_discriminant(
        table(spark, EXAMPLES_SCHEMA, rows + invalid_rows), pooling=0.2, shrinkage=0.3
    )

    points = rng.normal(size=(20, num_features))
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.3 * class_covs[0] + 0.7 * class_covs[1]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs, strict=True):
        shrunk_cov = 0.7 * (0.8 * class_cov + 0.2 * pooled_cov) + np.diag(
            0.3 * np.diag(pooled_cov) + 1e-4
        )
        centered = points - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.probability_good(points) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_classifies_held_out_documents_without_label_leakage(spark, small, tmp_path):
    labels = {
        label["doc_id"]: label["quality"] for label in table_rows(small, "labels")
    }
    rows = quality_scores(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in rows
        if row.doc_id in labels
    ]
    table(spark, "doc_id long, quality int", flipped_labels * 2).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    assert_rows(quality_scores(spark, str(tmp_path)), rows, tolerance=1e-6)


def test_degenerate_model_scores_every_text(spark):
    train_df = add_features(documents(spark, ["$$$ " * 20, prose(50, 0)])).selectExpr(
        "features", "doc_id AS label"
    )
    model = fit_discriminant(train_df)
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    scored_df = score_quality(
        add_features(
            with_conflicting_columns(docs_df, "features", "score", "predicted")
        ),
        model,
    )
    assert_conflicting_columns_preserved(scored_df)
    rows = scored_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert score_quality(add_features(documents(spark, [])), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 0, 0], 0.2)]
)
def test_score_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    model = fit_discriminant(
        table(
            spark, EXAMPLES_SCHEMA, [([1.0] * len(FEATURES), label) for label in labels]
        )
    )
    assert model.probability_good(np.ones((1, len(FEATURES)))) == pytest.approx([score])
