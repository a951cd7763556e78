import math
import random

import numpy as np
import pyarrow as pa
import pytest

from inkmask.llm.corpus import read_documents, read_table
from inkmask.llm.logistic import QuadraticLoss, fit_classifier, sigmoid
from inkmask.llm.quality import CoTrainingSettings, train_quality_model
from inkmask.llm.quality_features import (
    metadata_features,
    metadata_feature_indices,
    text_features,
)
from inkmask.llm.queries import PAGE_METADATA_COLUMNS
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_words,
    edge_case_rows,
    generate_prose,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_low_quality_text(seed):
    return " ".join(f"{word.upper()}!!" for word in generate_words(60, seed))


def reference_co_training(features, train_labels, settings):
    """Co-train row by row and return combined probabilities and pseudo-label counts. Labelled rows must come first."""
    n_labelled = len(train_labels)
    prior = math.log(
        (train_labels.sum() + 1) / (len(train_labels) - train_labels.sum() + 1)
    )
    threshold = math.log(settings.confidence / (1 - settings.confidence))
    unlabelled = range(len(train_labels), len(features[0]))
    pseudo_losses, pseudo_label_counts = [
        QuadraticLoss.none(x.shape[1]) for x in features
    ], []
    for _ in range(settings.rounds + 1):
        classifiers = [
            fit_classifier(x[:n_labelled], train_labels, *rest)
            for x, *rest in zip(features, settings.penalties, pseudo_losses)
        ]
        logits = [
            classifier.log_odds(x).round(9)
            for classifier, x in zip(classifiers, features)
        ]
        pseudo_losses, counts = [], []
        for x, classifier, teacher_logits in zip(
            features, classifiers, reversed(logits)
        ):
            pseudo_labels = {}
            for row in unlabelled:
                sign = 1 if logits[0][row] + logits[1][row] > prior else -1
                rank = sum(
                    sign * teacher_logits[other] > sign * teacher_logits[row]
                    for other in unlabelled
                )
                is_top_ranked = rank < settings.surest_share * sigmoid(
                    sign * prior
                ) * len(unlabelled)
                if abs(teacher_logits[row]) >= threshold:
                    pseudo_labels[row] = teacher_logits[row] > 0
                elif is_top_ranked and sign * teacher_logits[row] > sign * prior:
                    pseudo_labels[row] = sign > 0
            weight = settings.pseudo_weight * min(1, n_labelled / len(pseudo_labels))
            probs = {row: sigmoid(x[row] @ classifier.weights) for row in pseudo_labels}
            gradient = sum(
                (probs[row] - label) * x[row] for row, label in pseudo_labels.items()
            )
            hessian = sum(
                p * (1 - p) * np.outer(x[row], x[row]) for row, p in probs.items()
            )
            pseudo_losses.append(
                QuadraticLoss(classifier.weights, weight * gradient, weight * hessian)
            )
            counts.append(len(pseudo_labels))
        pseudo_label_counts.append(tuple(counts))
    return sigmoid(logits[0] + logits[1] - prior), pseudo_label_counts[:-1]


def test_co_training_matches_reference_and_weak_view_contributes_pseudo_labels(spark):
    rng = random.Random(0)
    settings = CoTrainingSettings(rounds=2, surest_share=0.3)
    is_good = [rng.random() < 0.6 for _ in range(400)]
    sources = [rng.choice("aabcd" if good else "bcdde") for good in is_good]
    rows = [
        (n, generate_prose(40, n) if good else make_low_quality_text(n), sources[n])
        for n, good in enumerate(is_good)
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    labels = spark.createDataFrame(enumerate(map(int, is_good[:120])), LABELS_SCHEMA)
    model = train_quality_model(docs.repartition(3), labels, ["source"], settings)

    indices = pa.array(
        [
            indices
            for (indices,) in docs.select(
                metadata_feature_indices(docs, ["source"])
            ).collect()
        ]
    )
    features = text_features(pa.array([text for _, text, _ in rows]))[0].astype(
        float
    ), metadata_features(indices)
    scores, pseudo_label_counts = reference_co_training(
        features, np.array(is_good[:120], float), settings
    )
    scored = model.score(docs).collect()
    assert [row.score for row in scored] == pytest.approx(scores, abs=1e-5)
    assert model.exchanged == pseudo_label_counts and all(map(all, pseudo_label_counts))
    assert all(0.05 < row.metadata_score < 0.95 for row in scored)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    model = train_quality_model(
        docs, labels, PAGE_METADATA_COLUMNS, CoTrainingSettings(rounds=1)
    )
    assert (
        model.exchanged == [(0, 0)]
        and model.score(docs).collect() == model.keep_good(docs).collect() == []
    )


def test_predicts_held_out_sample_labels(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    model = train_quality_model(
        docs, labels.where("doc_id % 3 > 0"), PAGE_METADATA_COLUMNS
    )
    confusion = collect_multiset(
        model.score(docs).join(labels.where("doc_id % 3 = 0"), "doc_id"),
        "quality",
        "keep",
    )
    assert confusion[1, True] >= 0.98 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.9 * (confusion[0, True] + confusion[0, False]) > 0


def test_each_view_learns_from_other_views_pseudo_labels(spark):
    # The "farm" and "press" sources have no labelled documents, so only the text view can infer their quality.
    sources = ["spam", "news"] * 40 + ["farm", "press", "spam", "news"] * 100
    rows = [
        (n, generate_prose(60, n) if n % 2 else make_low_quality_text(n), source)
        for n, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, source STRING"
    ).coalesce(2)
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], LABELS_SCHEMA)

    def train_and_score(rounds):
        model = train_quality_model(
            docs, labels, ["source"], CoTrainingSettings(rounds=rounds)
        )
        return model, dict(
            model.score(docs)
            .join(docs, "doc_id")
            .groupBy("source")
            .avg("metadata_score")
            .collect()
        )

    _, before = train_and_score(0)
    model, after = train_and_score(2)
    assert before["farm"] == pytest.approx(before["press"])
    assert after["farm"] < 0.25 < 0.75 < after["press"]
    assert all(
        to_text > 0 and to_metadata > 0 for to_text, to_metadata in model.exchanged
    )


def test_probabilities_are_calibrated_despite_overfitting():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=(20_400, 60)), np.ones(20_400)])
    labels = (rng.random(20_400) < sigmoid(2 * features[:, 0])).astype(float)
    model = fit_classifier(features[:400], labels[:400], 0.01, QuadraticLoss.none(61))
    probs = sigmoid(model.log_odds(features[400:]))
    assert model.slope < 0.8
    assert labels[400:][probs > 0.7].mean() == pytest.approx(
        probs[probs > 0.7].mean(), abs=0.05
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (
            n,
            (
                generate_prose(random.Random(n).randint(20, 200), n)
                if n % 2
                else make_low_quality_text(n)
            ),
        )
        for n in range(60)
    ] + edge_case_rows()
    docs = documents(spark, rows)
    labels = [(n, n % 2) for n in range(50)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), PAGE_METADATA_COLUMNS
    )
    scored = model.score(docs).collect()
    filtered_docs = model.keep_good(docs)

    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.keep for row in scored[:60]] == [n % 2 == 1 for n in range(60)]
    assert [row.score for row in scored[60:64]] == [0, 0, 0, 0]
    assert all(row.keep for row in scored[-5:])
    assert filtered_docs.columns == docs.columns
    assert [row.doc_id for row in filtered_docs.collect()] == [
        row.doc_id for row in scored if row.keep
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(
        spark,
        [
            (1, generate_prose(30, 1)),
            (2, generate_prose(30, 2)),
            (3, make_low_quality_text(3)),
        ],
    )
    model = train_quality_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        PAGE_METADATA_COLUMNS,
        CoTrainingSettings(rounds=1),
    )
    assert collect_multiset(model.score(docs), "keep", "score") == {(True, score): 3}
