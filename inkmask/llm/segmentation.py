"""Sample distinct SentencePiece segmentations of whole texts, and decode them.

Adding Gumbel noise to the log probability of every segmentation and taking the top k gives a sample without
replacement (Kool et al., 2019). There are far too many segmentations to perturb individually, so an A* search over
the lattice samples the noise lazily from the top down, only for the branches it visits (Maddison et al., 2014).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmask.llm.corpus import sanitize_text
from inkmask.llm.pieces import Lattice, Vocabulary
from inkmask.llm.tokens import Tokens, mix64, ranges, slice_batches, fibonacci_hash

_SAMPLE_FIELDS = "sample INT, ids ARRAY<INT>, n_pieces INT, log_prob DOUBLE, log_inclusion DOUBLE, round_trip BOOLEAN"


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 3,
    *,
    alpha: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each text, or all of them if there are fewer.

    The noise depends only on ``seed`` and the row's key, so reruns, task retries and duplicate rows produce the same
    samples. A null key is treated like any other key. A null or empty text has one segmentation with no pieces.
    Long texts and words are never truncated. Other columns are ignored, and empty input produces empty output.

    Args:
        model_file: path to a SentencePiece model. It is only read on the driver.
        alpha: 0 makes all segmentations equally likely, and larger values favour the most probable.

    Returns:
        One row per sample: ``key``, ``sample`` (0-based, in sampling order), ``ids``, ``n_pieces``, ``log_prob``
        (normalized over the text's segmentations), ``log_inclusion`` and ``round_trip`` (whether the ids decode to
        the text). Summing over the samples with importance weights ``exp(log_prob - log_inclusion)`` gives an
        unbiased estimate of an expectation over all segmentations.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed.")
    vocabulary = Vocabulary(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _sample_batch(batch, vocabulary, samples, alpha)

    input_df = docs.select(
        F.col(key), sanitize_text(text), F.xxhash64(F.lit(seed), key)
    ).toDF("key", "text", "seed")
    return input_df.mapInArrow(
        encode, f"{input_df.select('key').schema.toDDL()}, {_SAMPLE_FIELDS}"
    ).withColumnRenamed("key", key)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of piece ids to text. Nulls are preserved, and invalid UTF-8 becomes replacement characters."""
    vocabulary = Vocabulary(model_file)

    @F.arrow_udf("BINARY")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return F.make_valid_utf8(decode(ids).cast("string"))


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, n_samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    chunks = vocabulary.chunks(batch["text"])
    lattice = Lattice(chunks, vocabulary, alpha)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    paths = [
        sample_paths(lattice, chunks, mix64(seeds + np.uint64(sample_idx)))
        for sample_idx in range(n_samples)
    ]
    offsets = np.append(chunks.starts, len(chunks.data))[chunks.bounds]

    scores = np.full((len(batch), n_samples, 2), np.nan)
    for row, seed in enumerate(seeds.tolist()):
        row_scores = _PerturbedAStarSearch(
            lattice,
            [path[offsets[row] : offsets[row + 1]] for path in paths],
            Random(seed),
        ).run()
        scores[row, : len(row_scores)] = row_scores

    pieces = lattice.pieces.astype(np.int32)
    for sample_idx, path in enumerate(paths):
        starts = np.flatnonzero(path != 0)
        ids = pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), pieces.take(path.take(starts))
        )
        columns = {
            "key": batch["key"],
            "sample": np.full(len(batch), sample_idx, np.int32),
            "ids": ids,
            "n_pieces": ids.value_lengths(),
            "log_prob": scores[:, sample_idx, 0],
            "log_inclusion": scores[:, sample_idx, 1],
            "round_trip": pc.equal(
                vocabulary.decode(ids), batch["text"].cast(pa.binary())
            ),
        }
        yield pa.record_batch(columns).filter(~np.isnan(scores[:, sample_idx, 0]))


def sample_paths(lattice: Lattice, chunks: Tokens, seeds: np.ndarray) -> np.ndarray:
    """Sample one independent segmentation per text, returning the arc that starts at each byte (0 if none).

    The noise at a byte depends only on its text's seed and its offset within that text.
    """
    path = np.zeros(len(chunks.data), np.int32)
    text_starts = np.append(chunks.starts, 0)[chunks.bounds[:-1]]
    chunk_seeds = (seeds - fibonacci_hash(text_starts)).repeat(chunks.counts())

    offsets, nodes, active_seeds = (
        values[~lattice.is_long]
        for values in (chunks.starts, lattice.roots, chunk_seeds)
    )
    while len(nodes):
        path[offsets] = arcs = _sample_arcs(
            lattice, nodes, active_seeds + fibonacci_hash(offsets)
        )
        nodes = lattice.targets[arcs]
        active = np.flatnonzero(nodes != 0)
        offsets = offsets[active] + lattice.lengths[arcs[active]]
        nodes = nodes[active]
        active_seeds = active_seeds[active]

    # For long chunks, sample an arc at every byte, then traverse from the first byte and keep only the visited arcs.
    lengths = (chunks.ends - chunks.starts)[lattice.is_long]
    offsets = ranges(chunks.starts[lattice.is_long], lengths)
    arcs = _sample_arcs(
        lattice,
        lattice.long_nodes,
        chunk_seeds[lattice.is_long].repeat(lengths) + fibonacci_hash(offsets),
    )
    arc_lengths = memoryview(lattice.lengths[arcs])
    visited = np.zeros(len(arcs), bool)
    position = 0
    while position < len(arcs):
        visited[position] = True
        position += arc_lengths[position]
    path[offsets[visited]] = arcs[visited]
    return path


def _sample_arcs(
    lattice: Lattice, nodes: np.ndarray, counters: np.ndarray
) -> np.ndarray:
    draws = (mix64(counters) >> 11).view(np.int64) * 2.0**-53
    arcs = lattice.first_arcs[nodes]
    pending = np.flatnonzero(draws >= lattice.thresholds[arcs])
    while len(pending):
        arcs[pending] += 1
        pending = pending[draws[pending] >= lattice.thresholds[arcs[pending]]]
    return arcs


class _Sample(NamedTuple):
    """A segmentation's piece start offsets, and the negative log probability of each prefix of 0, 1, 2, ... pieces."""

    offsets: np.ndarray
    surprisals: np.ndarray


class _Branch(NamedTuple):
    """The segmentations that first diverge from sample ``parent`` at a piece index in ``[low, high)``.

    If ``arc`` is set, only those that diverge by taking that arc. ``cost`` is their best perturbed score, negated.
    """

    cost: float
    parent: int
    low: int
    high: int
    arc: int = 0


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text.

    A priority queue (the agenda) partitions the unsampled segmentations into branches. The best segmentation of the
    best branch is the next sample. The rest of that branch is split and requeued, with noise conditioned to score
    below that sample.

    The best segmentation of a branch is distributed like an ordinary sample from it. ``paths`` holds ordinary
    samples, precomputed for the whole batch; the search overwrites the prefix of each in place to match its branch.
    """

    def __init__(self, lattice: Lattice, paths: list[np.ndarray], rng: Random):
        self._lattice = lattice
        self._paths = paths
        self._random = rng
        self._agenda: list[_Branch] = []
        self._samples: list[_Sample] = []

    def run(self) -> list[tuple[float, float]]:
        """Run the search and return the log probability and log inclusion probability of each sample."""
        self._emit(-self._gumbel(), 0)
        while self._agenda and len(self._samples) < len(self._paths):
            branch = heapq.heappop(self._agenda)
            if fork := branch if branch.arc else self._narrow(branch):
                self._follow(fork)
                self._emit(fork.cost, fork.high)
        next_best_cost = self._agenda[0].cost if self._agenda else math.inf
        log_probs = [0.0 - sample.surprisals.item(-1) for sample in self._samples]
        return [
            (log_prob, _gumbel_log_survival(log_prob + next_best_cost))
            for log_prob in log_probs
        ]

    def _emit(self, cost: float, prefix_length: int) -> None:
        """Record the next path as a sample, and enqueue the others that share its first ``prefix_length`` pieces."""
        path = self._paths[len(self._samples)]
        (offsets,) = (path != 0).nonzero()
        surprisals = np.zeros(len(offsets) + 1)
        np.negative(
            self._lattice.log_chances.take(path.take(offsets)).cumsum(),
            out=surprisals[1:],
        )
        self._samples.append(_Sample(offsets, surprisals))
        self._push(_Branch(cost, len(self._samples) - 1, prefix_length, len(offsets)))

    def _narrow(self, branch: _Branch) -> _Branch | None:
        """Sample the piece and arc where a branch's best segmentation diverges, and enqueue the other sub-branches."""
        lattice, (cost, parent, low, high, _) = self._lattice, branch
        offsets, surprisals = self._samples[parent]
        low_surprisal = surprisals.item(low)
        high_surprisal = surprisals.item(high)
        sampled_surprisal = low_surprisal - math.log1p(
            self._random.random() * math.expm1(low_surprisal - high_surprisal)
        )
        fork_idx = (
            min(int(surprisals.searchsorted(sampled_surprisal, "right")), high) - 1
        )
        self._push(_Branch(cost, parent, low, fork_idx))
        self._push(_Branch(cost, parent, fork_idx + 1, high))

        parent_arc = self._paths[parent].item(offsets.item(fork_idx))
        node = lattice.origins.item(parent_arc)
        arcs = [
            arc
            for arc in range(
                lattice.first_arcs.item(node), lattice.first_arcs.item(node + 1)
            )
            if arc != parent_arc
        ]
        arcs.sort(key=lambda arc: lattice.log_chances.item(arc) + self._gumbel())
        for arc in arcs[:-1]:
            self._push(_Branch(cost, parent, fork_idx, fork_idx + 1, arc))
        return _Branch(cost, parent, fork_idx, fork_idx + 1, arcs[-1]) if arcs else None

    def _follow(self, fork: _Branch) -> None:
        """Copy the fork's prefix and arc into the next path, then resample the rest of that chunk."""
        lattice = self._lattice
        path = self._paths[len(self._samples)]
        offset = self._samples[fork.parent].offsets.item(fork.low)
        arc = fork.arc
        path[:offset] = self._paths[fork.parent][:offset]
        while arc:
            end = offset + lattice.lengths.item(arc)
            path[offset], path[offset + 1 : end] = arc, 0
            offset = end
            arc = lattice.first_arcs.item(lattice.targets.item(arc))
            draw = self._random.random()
            while draw >= lattice.thresholds.item(arc):
                arc += 1

    def _push(self, branch: _Branch) -> None:
        """Enqueue a branch with a new perturbed score, drawn from a Gumbel truncated at its current score."""
        surprisals = self._samples[branch.parent].surprisals
        low_surprisal = surprisals.item(branch.low)
        high_surprisal = surprisals.item(branch.high)
        if branch.arc:
            log_mass = self._lattice.log_chances.item(branch.arc) - low_surprisal
        elif high_surprisal > low_surprisal:
            log_mass = (
                math.log(-math.expm1(low_surprisal - high_surprisal)) - low_surprisal
            )
        else:
            return
        min_cost, max_cost = sorted((branch.cost, -log_mass - self._gumbel()))
        heapq.heappush(
            self._agenda,
            _Branch(max_cost + math.log1p(math.exp(min_cost - max_cost)), *branch[1:]),
        )

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._random.random() or 0.5))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that a score ``margin`` above a threshold exceeds it after adding Gumbel noise."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
