"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses only text features and the other only metadata features. Both are first fitted on the labelled
documents. In each round, each pseudo-labels its most confident unlabelled documents as extra training data for the
other. The final score multiplies their calibrated odds, treating the two views as conditionally independent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.llm.corpus import select_id_and_text, sanitize_text
from inkmask.llm.logistic import (
    Classifier,
    QuadraticLoss,
    fit_classifier,
    loss_derivatives,
    prior_log_odds,
    sigmoid,
)
from inkmask.llm.quality_features import (
    N_TEXT_FEATURES,
    metadata_features,
    metadata_feature_indices,
    text_features,
)
from inkmask.llm.tokens import (
    to_binary_array,
    slice_batches,
    iter_text_slices,
    utf8_bytes,
)
from inkmask.llm.vectors import VECTOR_SCHEMA, sum_vectors, to_vector_row
from inkmask.sources.scratch import materialize, release

_SCORE_COLUMNS = ("score", "text_score", "metadata_score")
_RANK_BINS = 4096


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training.

    Attributes:
        confidence: the minimum calibrated probability for a prediction to become a pseudo-label.
        surest_share: the fraction of each class's expected size to pseudo-label, most confident first, even below
            ``confidence``. These pseudo-labels are used only where the combined odds do not contradict them.
        pseudo_weight: the sample weight of a pseudo-label. Their total weight is capped at this fraction of the total
            weight of the true labels.
        max_labelled: the maximum number of labelled documents to use, sampled by key hash. All remaining documents
            are used as unlabelled data in every round.
        penalties: the L2 regularization strengths for the text weights and the metadata weights.
    """

    rounds: int = 3
    confidence: float = 0.95
    surest_share: float = 0.05
    pseudo_weight: float = 0.5
    max_labelled: int = 20_000
    penalties: tuple[float, float] = (0.01, 10.0)


@dataclass(frozen=True)
class QualityModel:
    """The trained text and metadata classifiers. ``exchanged`` counts the pseudo-labels each received per round."""

    metadata: Sequence[str]
    views: Sequence[Classifier]
    prior: float
    exchanged: Sequence[tuple[int, int]]

    def score(
        self,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Return (``key``, ``keep``, ``score``, ``text_score``, ``metadata_score``) for each row of ``docs``.

        Scores are probabilities of good quality, and ``keep`` is true when ``score >= threshold``. Null, empty or blank
        text has ``score`` 0, and long text is never truncated. This is a map-only transformation: rows with null or
        duplicate keys are scored independently, other columns are ignored, and empty input gives empty output.
        """
        scored = docs.select(
            F.col(key).alias("key"), self._scores(docs, text).alias("scores")
        )
        return scored.select(
            F.col("key").alias(key),
            (F.col("scores.score") >= threshold).alias("keep"),
            "scores.*",
        )

    def keep_good(
        self, docs: DataFrame, *, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`score` marks as ``keep``, preserving all columns."""
        return docs.where(self._scores(docs, text)["score"] >= threshold)

    def _scores(self, docs: DataFrame, text: str) -> Column:
        def score_slice(texts: pa.Array, metadata_indices: pa.Array) -> pa.Array:
            features, has_words = text_features(texts)
            text_logits = self.views[0].log_odds(features)
            metadata_logits = self.views[1].log_odds(
                metadata_features(metadata_indices)
            )
            scores = [
                has_words * sigmoid(text_logits + metadata_logits - self.prior),
                sigmoid(text_logits),
                sigmoid(metadata_logits),
            ]
            return pa.StructArray.from_arrays(
                [score.round(6) for score in scores], _SCORE_COLUMNS
            )

        @F.arrow_udf(
            f"STRUCT<{', '.join(f'{name} DOUBLE' for name in _SCORE_COLUMNS)}>"
        )
        def score_quality(texts: pa.Array, metadata_indices: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    score_slice(texts[rows], metadata_indices[rows])
                    for rows in iter_text_slices(texts)
                ]
            )

        return score_quality(
            sanitize_text(text), metadata_feature_indices(docs, self.metadata)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    settings: CoTrainingSettings = CoTrainingSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Co-train a quality model on ``docs``, using the ``metadata`` columns as the second view.

    ``labels`` has the columns ``key`` and ``label``, with 1 for good and 0 for bad. Other values, conflicting labels,
    and labels with null or unmatched keys are ignored. Unless both classes are present, every document with at least
    one word scores the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    featurized = materialize(
        _extract_features(
            select_id_and_text(
                docs, key, text, metadata_feature_indices(docs, metadata).alias("slots")
            )
        )
    )
    sampled_labels = materialize(
        _sample_valid_labels(
            labels.select(key, label).toDF("doc_id", "label"), featurized, settings
        )
    )
    train_table = (
        featurized.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("features", "slots")).alias("views"))
        .select("doc_id", "label", "views.*")
        .toArrow()
        .sort_by("doc_id")
    )
    targets = train_table["label"].to_numpy()
    features = _to_view_matrices(
        train_table["features"].combine_chunks(), train_table["slots"].combine_chunks()
    )

    def fit(pseudo_losses: Sequence[QuadraticLoss]) -> list[Classifier]:
        return [
            fit_classifier(x, targets, *args)
            for x, *args in zip(features, settings.penalties, pseudo_losses)
        ]

    views = fit([QuadraticLoss.none(x.shape[1]) for x in features])
    exchanged = []
    unlabelled = featurized.join(F.broadcast(sampled_labels), "doc_id", "left_anti")
    aggregate = partial(
        _sum_over_batches, unlabelled, featurized.rdd.getNumPartitions()
    )
    prior = prior_log_odds(targets)
    for _ in range(settings.rounds):
        counts, pseudo_losses = zip(
            *_exchange_pseudo_labels(aggregate, views, prior, len(targets), settings)
        )
        views = fit(pseudo_losses)
        exchanged.append(counts)
    release(featurized, sampled_labels)
    return QualityModel(metadata, views, prior, exchanged)


def _extract_features(docs: DataFrame) -> DataFrame:
    """Featurize each document that has at least one word, so training rounds need not reread the text."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, has_words = text_features(batch["text"])
            packed = to_binary_array(
                features.ravel(), np.arange(len(batch) + 1) * N_TEXT_FEATURES
            )
            yield batch.drop_columns("text").append_column("features", packed).filter(
                has_words
            )

    return docs.mapInArrow(
        featurize, "doc_id BIGINT, slots ARRAY<INT>, features BINARY"
    )


def _sample_valid_labels(
    labels: DataFrame, featurized: DataFrame, settings: CoTrainingSettings
) -> DataFrame:
    label = F.col("label").try_cast("double")
    consistent = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .where(label.isin(0, 1))
    )
    matched = consistent.join(featurized.select("doc_id"), "doc_id", "left_semi")
    return matched.orderBy(F.xxhash64("doc_id")).limit(settings.max_labelled)


def _to_view_matrices(
    features: pa.Array, metadata_indices: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    text_values = utf8_bytes(features)[0].view(np.float32).astype(np.float64)
    return text_values.reshape(-1, N_TEXT_FEATURES), metadata_features(metadata_indices)


def _exchange_pseudo_labels(
    aggregate: Callable[..., list[np.ndarray]],
    views: Sequence[Classifier],
    prior: float,
    n_labelled: int,
    settings: CoTrainingSettings,
) -> Iterator[tuple[int, QuadraticLoss]]:
    """Yield, for each view, the number of pseudo-labels it receives and a quadratic approximation of their loss.

    The first pass ranks all documents with a log-odds histogram. The second sums the pseudo-label loss derivatives.
    """
    logit_threshold = np.log(settings.confidence / (1 - settings.confidence))
    edges = np.linspace(-logit_threshold, logit_threshold, _RANK_BINS - 1)

    def compute_histograms(features: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        for view, x in zip(views, features):
            yield np.bincount(
                np.digitize(view.log_odds(x), edges), minlength=_RANK_BINS
            )

    # Select a bin if the more confident bins together fall short of the target fraction.
    target_fractions = settings.surest_share * sigmoid(np.array([-prior, prior]))
    bin_fractions = [
        counts / max(counts.sum(), 1)
        for counts in aggregate(compute_histograms, [_RANK_BINS] * 2)
    ]
    is_top_bin = [
        np.array([fractions.cumsum() - fractions, 1 - fractions.cumsum()])
        < target_fractions[:, None]
        for fractions in bin_fractions
    ]

    def compute_derivatives(features: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        logits = [view.log_odds(x) for view, x in zip(views, features)]
        is_good = sum(logits) > prior
        for student, teacher in ((0, 1), (1, 0)):
            teacher_logits = logits[teacher]
            is_confident = np.abs(logits[teacher]) >= logit_threshold
            agrees_with_combined = np.where(
                is_good, teacher_logits > prior, teacher_logits < prior
            )
            mask = (
                is_confident
                | agrees_with_combined
                & is_top_bin[teacher][
                    is_good.astype(int), np.digitize(teacher_logits, edges)
                ]
            )
            pseudo_labels = np.where(is_confident, teacher_logits > 0, is_good)
            yield mask.sum()
            yield from loss_derivatives(
                features[student][mask], pseudo_labels[mask], views[student].weights
            )

    totals = aggregate(
        compute_derivatives,
        [
            size
            for view in views
            for size in (1, len(view.weights), len(view.weights) ** 2)
        ],
    )
    for view, (count,), gradient, hessian in zip(
        views, totals[0::3], totals[1::3], totals[2::3]
    ):
        weight = settings.pseudo_weight * min(1, n_labelled / max(count, 1))
        yield int(count), QuadraticLoss(
            view.weights, weight * gradient, weight * hessian.reshape(len(gradient), -1)
        )


def _sum_over_batches(
    featurized: DataFrame,
    n_tasks: int,
    compute_stats: Callable[..., Iterable[np.ndarray]],
    sizes: Sequence[int],
) -> list[np.ndarray]:
    """Apply ``compute_stats`` to each batch's feature matrices and sum the results without shuffling documents."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_stats = (
            list(compute_stats(_to_view_matrices(batch["features"], batch["slots"])))
            for batch in batches
        )
        yield to_vector_row(
            sum(
                (np.concatenate(arrays, axis=None) for arrays in batch_stats),
                np.zeros(sum(sizes)),
            )
        )

    total = sum_vectors(
        featurized.mapInArrow(sum_partition, VECTOR_SCHEMA), n_tasks, sum(sizes)
    )
    return np.split(total, np.cumsum(sizes)[:-1])
