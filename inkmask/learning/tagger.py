"""A word tagger that detects names, places and other entities from word form and context, without a lexicon."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.matching import find_spans
from inkmask.functions.overlaps import with_overlapping
from inkmask.functions.patterns import NAME_CANDIDATE
from inkmask.functions.spans import (
    SPAN_FIELDS,
    SPANS_SCHEMA,
    filter_spans_by_label,
    filter_valid_spans,
)
from inkmask.learning.word_features import NUM_HASH_BUCKETS, word_features
from inkmask.operators.batches import TextBatch, map_text_batches, iter_text_batches
from inkmask.operators.recognizer import BatchRecognizer
from inkmask.operators.rows import explode_structs
from inkmask.sources.outputs import replace_output
from inkmask.sources.scratch import materialize, release

OUTSIDE_TAG = "O"

_LEARNING_RATE = 0.25
_WORDS_PER_MINIBATCH = 128
_LOCAL_EPOCHS = 2
_SHARD_CHARACTERS = 50_000
# Weight deltas are quantized to multiples of this step so that their sums are exact and order-independent.
_DELTA_QUANTIZATION_STEP = 2.0**-16


@dataclass(frozen=True)
class WordTagger:
    """A multinomial logistic regression model that tags each word as ``O``, ``B-<kind>`` or ``I-<kind>``.

    Features are hashed into a fixed number of buckets, so the model stays small regardless of the amount of
    training data. It is broadcast and applied without a shuffle.

    Attributes:
        weights: a ``slot`` column (the hash bucket), then one column per tag: ``O`` and the begin and inside
            tag of each kind. Buckets without a row have zero weights.
    """

    spark: SparkSession
    weights: pa.Table

    @property
    def tags(self) -> list[str]:
        return self.weights.column_names[1:]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        kinds: Mapping[str, str],
        text: str = "text",
        spans: str = "spans",
        iterations: int = 2,
        *,
        with_candidates: bool = False,
    ) -> WordTagger:
        """Train on documents with labelled ``spans``. ``kinds`` maps each label to learn to its tag kind.

        Set ``with_candidates`` when training a tagger for the third pass; it adds each name candidate as a
        separate example. Without it, the model tends to tag any isolated capitalised word as a name.

        Each word is tagged from the span containing its first character. Training uses iterative parameter
        mixing (McDonald, Hall and Mann, 2010): the model is updated independently on each shard of the documents,
        and Spark averages the updates per hash bucket. This needs a few passes over the data where L-BFGS needs
        dozens. Each example's hash determines its shard and its order within it, so the model is reproducible
        on any cluster.
        """
        tags = [
            OUTSIDE_TAG,
            *(
                f"{prefix}-{kind}"
                for kind in dict.fromkeys(kinds.values())
                for prefix in "BI"
            ),
        ]
        begin_tag_ids = {
            label: tags.index(f"B-{kind}") for label, kind in kinds.items()
        }
        schema = pa.schema({"slot": pa.int32(), **dict.fromkeys(tags, pa.float32())})
        tagger = cls(docs.sparkSession, schema.empty_table())
        labelled = docs.select(
            text, filter_valid_spans(text, filter_spans_by_label(spans, list(kinds)))
        ).toDF("text", "spans")
        if with_candidates:
            labelled = labelled.union(_extract_candidate_examples(labelled))
        # Downsample duplicates to sqrt(count) so frequent examples outweigh similar rare ones without dominating.
        copy_index = F.explode(F.sequence(F.lit(1), F.ceil(F.sqrt("count"))))
        downsampled = (
            labelled.groupBy("text", "spans").count().withColumn("copy", copy_index)
        )
        examples = materialize(
            downsampled.select(
                "text", "spans", F.xxhash64("text", "spans", "copy").alias("place")
            )
        )
        n_shards = math.ceil(
            (examples.agg(F.sum(F.length("text"))).first()[0] or 1) / _SHARD_CHARACTERS
        )
        for _ in range(iterations):
            tagger = tagger._improved(
                examples.withColumn("shard", F.pmod("place", F.lit(n_shards))),
                begin_tag_ids,
            )
        release(examples)
        return tagger

    def save(self, path: str) -> None:
        """Write the weights as a table, overwriting any existing model."""
        replace_output(self.spark.createDataFrame(self.weights), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordTagger:
        """Load a model written by :meth:`save`."""
        weights = spark.read.parquet(path).limit(NUM_HASH_BUCKETS + 1).toArrow()
        if len(weights) > NUM_HASH_BUCKETS or weights.column_names[:2] != [
            "slot",
            OUTSIDE_TAG,
        ]:
            raise ValueError(f"The table at {path} is not a word tagger.")
        return cls(spark, weights)

    def word_recognizer(self) -> BatchRecognizer:
        """Return a recognizer that emits one span per word, with its most likely tag and that tag's ``score``."""
        tags = pa.array(self.tags)

        def decode_words(batch: TextBatch, probs: np.ndarray) -> pa.Array:
            labels = tags.take(probs.argmax(axis=1))
            return batch.spans(
                batch.word_starts,
                batch.word_ends,
                labels,
                score=probs.max(axis=1).astype(float),
            )

        return self._recognizer(
            decode_words, f"ARRAY<STRUCT<{SPAN_FIELDS}, score DOUBLE>>"
        )

    def token_recognizer(self) -> BatchRecognizer:
        """Return a recognizer that emits one span per word with P(entity) > 0.5, with its most likely entity tag."""
        tags = pa.array(self.tags[1:])

        def decode_tokens(batch: TextBatch, probs: np.ndarray) -> pa.Array:
            is_entity = probs[:, 0] < 0.5
            labels = tags.take(probs[is_entity, 1:].argmax(axis=1))
            return batch.spans(
                batch.word_starts[is_entity], batch.word_ends[is_entity], labels
            )

        return self._recognizer(decode_tokens, SPANS_SCHEMA)

    def entity_recognizer(self) -> BatchRecognizer:
        """Return a recognizer that merges each begin tag and its inside tags into disjoint spans labelled by kind."""
        kind_names = pa.array([tag[2:] for tag in self.tags[1::2]])

        def decode_entities(batch: TextBatch, probs: np.ndarray) -> pa.Array:
            # Include every word with P(entity) > 0.5, even if its kind is uncertain.
            kinds, is_inside = np.divmod(probs[:, 1:].argmax(axis=1), 2)
            kinds[probs[:, 0] >= 0.5] = -1
            is_first_word = np.diff(batch.word_texts, prepend=-1) > 0
            is_continuation = (
                (is_inside == 1) & (kinds == np.roll(kinds, 1)) & ~is_first_word
            )
            is_start = (kinds >= 0) & ~is_continuation
            is_end = (kinds >= 0) & ~np.roll(is_continuation, -1)
            return batch.spans(
                batch.word_starts[is_start],
                batch.word_ends[is_end],
                kind_names.take(kinds[is_start]),
            )

        return self._recognizer(decode_entities, SPANS_SCHEMA)

    def _recognizer(
        self, decode: Callable[[TextBatch, np.ndarray], pa.Array], schema: str
    ) -> BatchRecognizer:
        # Workers reuse broadcast values across tasks, so the empty list acts as a per-worker cache of dense weights.
        broadcast_state = self.spark.sparkContext.broadcast((self.weights, []))

        def run_tagger(texts: pa.Array) -> pa.Array:
            weights, dense_cache = broadcast_state.value
            if not dense_cache:
                dense_cache.append(_dense(weights))
            return map_text_batches(
                texts,
                lambda batch: decode(
                    batch, _predict_probabilities(dense_cache[0], word_features(batch))
                ),
            )

        return BatchRecognizer(run_tagger, schema)

    def _improved(
        self, examples: DataFrame, begin_tag_ids: Mapping[str, int]
    ) -> WordTagger:
        broadcast_weights = self.spark.sparkContext.broadcast(self.weights)

        def train_shard(shard: pa.Table) -> pa.Table:
            initial_weights = _dense(broadcast_weights.value)
            weights = initial_weights.copy()
            squared_grads = np.zeros(initial_weights.shape, initial_weights.dtype)
            texts, spans = (
                column.combine_chunks()
                for column in shard.sort_by("place").select(["text", "spans"])
            )
            for rows, words in iter_text_batches(texts):
                _run_adagrad_epoch(
                    weights,
                    squared_grads,
                    word_features(words),
                    _encode_gold_tags(words, spans[rows], begin_tag_ids),
                )
            buckets = np.flatnonzero(squared_grads.any(axis=1))
            deltas = (
                np.rint(
                    (weights[buckets] - initial_weights[buckets])
                    / _DELTA_QUANTIZATION_STEP
                )
                * _DELTA_QUANTIZATION_STEP
            )
            return pa.table([buckets, *deltas.T], schema=broadcast_weights.value.schema)

        schema = ", ".join(["slot INT", *(f"`{tag}` FLOAT" for tag in self.tags)])
        # Shards are small but compute-heavy, so repartition explicitly to stop Spark coalescing partitions by size.
        shards = examples.repartition(
            self.spark.sparkContext.defaultParallelism, "shard"
        ).groupBy("shard")
        mean_deltas = (
            shards.applyInArrow(train_shard, schema)
            .groupBy("slot")
            .avg(*self.tags)
            .toArrow()
        )
        weights = _dense(self.weights) + _dense(mean_deltas)
        buckets = np.flatnonzero(weights.any(axis=1))
        return WordTagger(
            self.spark,
            pa.table([buckets, *weights[buckets].T], schema=self.weights.schema),
        )


def _extract_candidate_examples(docs: DataFrame) -> DataFrame:
    """Return one row per name candidate, with its ``text`` and the labelled ``spans`` clipped to it."""
    candidates = with_overlapping(
        find_spans("text", [NAME_CANDIDATE]), filter_valid_spans("text", "spans")
    )
    return explode_structs(docs, candidates).selectExpr(
        "span.surface AS text",
        """transform(others, gold -> named_struct(
               'start_char', greatest(gold.start_char - span.start_char, 0),
               'end_char', least(gold.end_char, span.end_char) - span.start_char,
               'label', gold.label)) AS spans""",
    )


def _dense(table: pa.Table) -> np.ndarray:
    buckets, *columns = (column.to_numpy() for column in table.columns)
    weights = np.zeros((NUM_HASH_BUCKETS, len(columns)), np.float32)
    weights[buckets] = np.column_stack(columns)
    return weights


def _predict_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return softmax tag probabilities for each word. A fixed bias makes ``O`` the most likely tag by default."""
    logits = sum(weights.take(buckets, axis=0) for buckets in features)
    logits[:, 0] += np.log(10 * weights.shape[1])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _encode_gold_tags(
    words: TextBatch, spans: pa.ListArray, begin_tag_ids: Mapping[str, int]
) -> np.ndarray:
    text_offsets = words.text_starts[spans.value_parent_indices()]
    gold_spans = spans.flatten()
    starts, ends = (
        np.searchsorted(words.word_starts, text_offsets + gold_spans.field(f))
        for f in ("start_char", "end_char")
    )
    tags = np.zeros(len(words.word_starts), int)
    for start, end, label in zip(starts, ends, gold_spans.field("label").to_pylist()):
        tags[start:end] = begin_tag_ids[label] + (np.arange(start, end) > start)
    return tags


def _run_adagrad_epoch(
    weights: np.ndarray,
    squared_grads: np.ndarray,
    features: np.ndarray,
    tags: np.ndarray,
) -> None:
    """Run minibatch AdaGrad in place over shuffled words, skipping those already tagged correctly and confidently."""
    shuffle = np.random.default_rng(0).permutation
    order = np.concatenate([shuffle(len(tags)) for _ in range(_LOCAL_EPOCHS)])
    for start in range(0, len(order), _WORDS_PER_MINIBATCH):
        minibatch = order[start : start + _WORDS_PER_MINIBATCH]
        errors = _predict_probabilities(weights, features[:, minibatch])
        errors[np.arange(len(minibatch)), tags[minibatch]] -= 1
        needs_update = errors.min(axis=1) < -0.05
        buckets, inverse_indices = np.unique(
            features[:, minibatch[needs_update]], return_inverse=True
        )
        gradient = np.zeros((len(buckets), weights.shape[1]), weights.dtype)
        np.add.at(gradient, inverse_indices, errors[needs_update])
        squared_grads[buckets] += gradient**2
        weights[buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(1 + squared_grads[buckets])
        )
