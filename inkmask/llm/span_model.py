"""A semi-Markov conditional random field (CRF) for typed span detection, with distributed training on Spark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.llm.corpus import group_by_partition_id
from inkmask.llm.segment_features import HASH_BITS, SegmentedTexts
from inkmask.llm.semi_markov import (
    Lattice,
    viterbi_decode,
    viable_candidate_mask,
    find_covered_regions,
)
from inkmask.llm.tokens import iter_text_slices
from inkmask.sources import hadoop
from inkmask.sources.outputs import replace_output
from inkmask.sources.scratch import materialize, release

Span = tuple[str, int, int]

_N_SHARDS = 8
_N_MIXES = 3
_STEPS_PER_MIX = 64
_N_MINIBATCHES = 32
_LEARNING_RATE = 1.2
# Every span starts out unlikely. Probability errors within the tolerance are left out of the feature gradient.
_FIRST_LOG_ODDS, _TOLERANCE = -7.0, 0.002
_MAX_REGION_LENGTH = 96


@dataclass(frozen=True)
class SpanModel:
    """CRF parameters. ``weights`` holds the hashed feature weights for all ``kinds``, then the transition weights."""

    kinds: Sequence[str]
    weights: np.ndarray

    @classmethod
    def untrained(cls, kinds: Sequence[str]) -> SpanModel:
        """Create an initial model that predicts no spans."""
        model = cls(
            tuple(kinds),
            np.zeros((len(kinds) << HASH_BITS) + (len(kinds) + 1) ** 2, np.float32),
        )
        model.transitions[:, 1:] = _FIRST_LOG_ODDS
        return model

    @property
    def transitions(self) -> np.ndarray:
        """The matrix of label-to-label transition scores. Index 0 is the outside label."""
        return self.weights[len(self.kinds) << HASH_BITS :].reshape(
            len(self.kinds) + 1, -1
        )

    def scores(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the score of each candidate for each kind."""
        feature_weights = self.weights[: len(self.kinds) << HASH_BITS].reshape(
            -1, len(self.kinds)
        )
        return sum(feature_weights.take(row, axis=0) for row in feature_ids)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the non-overlapping (kind, start, end) spans of each full text's best labelling, in code points."""
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for rows in iter_text_slices(texts, 1 << 18):
            segmented = SegmentedTexts(texts[rows])
            viable_candidates = []
            for first_ids, last_ids, feature_ids in segmented.candidates():
                viable = np.flatnonzero(
                    viable_candidate_mask(
                        scores := self.scores(feature_ids), self.transitions
                    )
                )
                viable_candidates.append(
                    (first_ids[viable], last_ids[viable], scores[viable])
                )
            first_ids, last_ids, scores = map(np.concatenate, zip(*viable_candidates))
            starts = segmented.positions[first_ids]
            ends = segmented.positions[last_ids] + 1
            selected, kind_ids = (
                np.array(viterbi_decode(starts, ends, scores, self.transitions), int)
                .reshape(-1, 2)
                .T
            )
            locations = segmented.places(first_ids[selected], last_ids[selected])
            for kind_id, text_id, start, end in np.column_stack(
                [kind_ids, *locations]
            ).tolist():
                spans_by_text[rows.start + text_id].append(
                    (self.kinds[kind_id], start, end)
                )
        return spans_by_text


def save_span_model(spark: SparkSession, model: SpanModel, path: str) -> None:
    """Save the fixed-size model to ``path``, overwriting any existing model."""
    model_table = pa.table(
        {"kinds": [list(model.kinds)], "weights": [model.weights.tobytes()]}
    )
    replace_output(spark.createDataFrame(model_table), path)


def load_span_model(spark: SparkSession, path: str) -> SpanModel:
    """Load the model saved at ``path``."""
    [(kinds, weights)] = spark.read.parquet(hadoop.literal(path)).collect()
    return SpanModel(tuple(kinds), np.frombuffer(weights, np.float32))


def train_span_model(examples: DataFrame, kinds: Sequence[str]) -> SpanModel:
    """Train on a bounded number of rows with non-null ``text`` and ``spans`` (kind, start_char, end_char).

    Each shard maximizes the conditional likelihood with AdaGrad. The shard weights are then averaged, weighted by
    their sums of squared gradients, so that rare kinds are not diluted. Shard assignment depends only on the text.
    The region around a span is excluded from training if its kind is not in ``kinds`` or it matches no candidate.
    """
    shard = F.pmod(F.xxhash64("text", F.lit("shard")), F.lit(_N_SHARDS)).cast("int")
    sharded_df = materialize(
        examples.select(
            "text", "spans", shard.alias("shard"), F.xxhash64("text").alias("draw")
        )
    )
    model = SpanModel.untrained(kinds)
    sq_grads = np.zeros_like(model.weights)
    for _ in range(_N_MIXES):
        indices, weights, new_sq_grads = _average_shard_updates(
            sharded_df, model, sq_grads
        )
        model.weights[indices] = weights
        sq_grads[indices] += new_sq_grads / _N_SHARDS
    release(sharded_df)
    return model


def _average_shard_updates(
    examples: DataFrame, model: SpanModel, sq_grads: np.ndarray
) -> list[np.ndarray]:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        (model.kinds, model.weights, sq_grads)
    )

    def train(shard: pa.Table) -> pa.Table:
        kinds, weights, prev_sq_grads = broadcast_state.value
        return _train_shard(
            shard.sort_by("draw"), SpanModel(kinds, weights), prev_sq_grads
        )

    updates = group_by_partition_id(examples, "shard", _N_SHARDS).applyInArrow(
        train, "place BIGINT, weight FLOAT, evidence DOUBLE"
    )
    means = (
        updates.groupBy("place")
        .agg(F.expr("sum(weight * evidence) / sum(evidence)"), F.sum("evidence"))
        .toArrow()
    )
    broadcast_state.unpersist()
    return [column.to_numpy() for column in means.columns]


def _train_shard(
    examples: pa.Table, initial_model: SpanModel, prev_sq_grads: np.ndarray
) -> pa.Table:
    """Run AdaGrad on one shard and return each updated weight with its sum of squared gradients (``evidence``)."""
    model = SpanModel(initial_model.kinds, initial_model.weights.copy())
    sq_grads = np.zeros(len(initial_model.weights))
    for minibatch in islice(
        cycle(_iter_minibatches(examples, model.kinds)), _STEPS_PER_MIX
    ):
        indices, gradient = minibatch.gradient(model)
        sq_grads[indices] += gradient**2
        model.weights[indices] += (
            _LEARNING_RATE
            * gradient
            / np.sqrt(1 + prev_sq_grads[indices] + sq_grads[indices])
        )
    indices = np.flatnonzero(sq_grads)
    return pa.table(
        {
            "place": indices,
            "weight": model.weights[indices],
            "evidence": sq_grads[indices],
        }
    )


class _Minibatch(NamedTuple):
    """A batch of candidates, with the segment and transition counts observed in the gold labelling."""

    lattice: Lattice
    slots: np.ndarray
    right_segments: np.ndarray
    right_transitions: np.ndarray

    def gradient(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse log-likelihood gradient (observed minus expected counts) as weight indices and values."""
        expected_segments, expected_transitions = self.lattice.expectations(
            model.scores(self.slots), model.transitions
        )
        errors = self.right_segments - expected_segments
        n_kinds = len(model.kinds)
        candidates, kind_ids = np.nonzero(np.abs(errors) > _TOLERANCE)
        indices, inverse = np.unique(
            (self.slots[:, candidates] * n_kinds + kind_ids).ravel(),
            return_inverse=True,
        )
        feature_grad = np.bincount(
            inverse,
            np.tile(errors[candidates, kind_ids], len(self.slots)),
            len(indices),
        )
        # The first transition weight, outside to outside, is fixed at 0.
        transition_grad = (self.right_transitions - expected_transitions).ravel()[1:]
        transition_indices = np.arange(
            len(model.weights) - len(transition_grad), len(model.weights)
        )
        return np.append(indices, transition_indices), np.append(
            feature_grad, transition_grad
        )


def _iter_minibatches(examples: pa.Table, kinds: Sequence[str]) -> Iterator[_Minibatch]:
    """Yield training minibatches.

    Regions are skipped if they are too long, or if their gold labelling is unknown or cannot be built from candidates.
    """
    texts = examples["text"].combine_chunks()
    for rows in iter_text_slices(texts, texts.nbytes // _N_MINIBATCHES + 1):
        segmented = SegmentedTexts(texts[rows])
        first_ids, last_ids, feature_ids = (
            np.concatenate(parts, axis=-1) for parts in zip(*segmented.candidates())
        )
        starts = segmented.positions[first_ids]
        ends = segmented.positions[last_ids] + 1
        region_starts, region_ends = find_covered_regions(starts, ends)
        region_ids = np.searchsorted(region_ends, ends)
        is_usable = region_ends - region_starts <= _MAX_REGION_LENGTH
        text_ids, start_chars, end_chars = segmented.places(first_ids, last_ids)
        gold = np.zeros((len(starts), len(kinds)), bool)
        for text_id, spans in enumerate(examples["spans"][rows].to_pylist()):
            candidates = np.flatnonzero(text_ids == text_id) if spans else None
            for kind, start, end in dict.fromkeys(
                tuple(span.values()) for span in spans
            ):
                overlapping = candidates[
                    (start_chars[candidates] < end) & (start < end_chars[candidates])
                ]
                exact_matches = overlapping[
                    (start_chars[overlapping] == start)
                    & (end_chars[overlapping] == end)
                ]
                if kind in kinds and len(exact_matches) and not gold[overlapping].any():
                    gold[exact_matches, kinds.index(kind)] = True
                else:
                    is_usable[region_ids[overlapping]] = False
        if (keep_mask := is_usable[region_ids]).any():
            lattice = Lattice(starts[keep_mask], ends[keep_mask])
            gold = gold[keep_mask]
            _, transition_counts = lattice.expectations(
                np.where(gold, 50.0, -50.0), np.zeros((len(kinds) + 1,) * 2)
            )
            yield _Minibatch(
                lattice, feature_ids[:, keep_mask], gold, transition_counts
            )
