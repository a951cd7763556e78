"""Inference in a semi-Markov conditional random field.

A labelling selects non-overlapping candidate segments and assigns each an entity type. Every other position is its
own segment with label 0 (outside). The score of a labelling is the sum of its segment scores and the transition scores
between consecutive labels. Outside segments and transitions between them score 0, so plain text needs no computation.

Candidates are defined by ``starts`` and ``ends``, and ``scores`` has one column per entity type. The square matrix
``transitions`` is indexed by the outside label first, followed by the entity types.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np


class Lattice:
    """The lattice of all labellings of the candidates, split into independent regions (runs of covered positions)."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        region_starts, region_ends = find_covered_regions(starts, ends)
        # Nodes are the boundaries between positions, numbered consecutively across all regions.
        node_counts = region_ends - region_starts + 1
        self._first_nodes = np.cumsum(node_counts) - node_counts
        self._last_nodes = np.cumsum(node_counts) - 1
        self._region = np.arange(len(node_counts)).repeat(node_counts)
        node_offsets = (self._first_nodes - region_starts)[
            np.searchsorted(region_ends, ends)
        ]
        outside_starts = np.delete(np.arange(node_counts.sum()), self._last_nodes)
        self._starts = np.append(starts + node_offsets, outside_starts)
        self._ends = np.append(ends + node_offsets, outside_starts + 1)
        self._forward = list(
            _iter_wavefronts(
                self._ends, self._ends - self._first_nodes[self._region[self._ends]]
            )
        )
        self._backward = list(
            _iter_wavefronts(
                self._starts,
                self._last_nodes[self._region[self._starts]] - self._starts,
            )
        )

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each (candidate, entity type) and the expected transition counts."""
        segment_scores = np.full((len(self._starts), len(transitions)), -np.inf)
        segment_scores[: len(scores), 1:], segment_scores[len(scores) :, 0] = scores, 0
        alpha_in, alpha_out = self._sweep(
            segment_scores, transitions, self._forward, self._starts, self._first_nodes
        )
        beta_in, beta_out = self._sweep(
            segment_scores, transitions.T, self._backward, self._ends, self._last_nodes
        )
        log_z = alpha_out[self._last_nodes, 0][self._region, None]
        starts = self._starts[: len(scores)]
        ends = self._ends[: len(scores)]
        marginals = np.exp(
            (alpha_out - log_z)[starts, 1:] + scores + beta_out[ends, 1:]
        )
        return marginals, np.exp(
            (alpha_in - log_z)[:, :, None] + transitions + beta_in[:, None, :]
        ).sum(axis=0)

    def _sweep(
        self,
        segment_scores: np.ndarray,
        transitions: np.ndarray,
        wavefronts: list,
        sources: np.ndarray,
        initial_nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward or backward pass, returning the incoming and outgoing log path weights per node and label."""
        incoming, outgoing = np.full((2, len(self._region), len(transitions)), -np.inf)
        incoming[initial_nodes, 0], outgoing[initial_nodes] = 0, transitions[0]
        for segment_ids, group_starts, nodes in wavefronts:
            incoming[nodes] = np.logaddexp.reduceat(
                outgoing[sources[segment_ids]] + segment_scores[segment_ids],
                group_starts,
            )
            row_max = incoming[nodes].max(axis=1, keepdims=True)
            outgoing[nodes] = row_max + np.log(
                np.exp(incoming[nodes] - row_max) @ np.exp(transitions, dtype=float)
            )
        return incoming, outgoing


def find_covered_regions(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the starts and ends of the merged regions."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def viable_candidate_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates that could outscore the outside label for some pair of neighbouring labels.

    The best labelling contains no other candidates, so the rest can be pruned.
    """
    gains = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    return reduce(np.logical_or, (scores > -gains[1:]).T)


def viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (candidate, entity type) pairs of the highest-scoring labelling, from left to right."""
    # A candidate with no adjacent candidate can only appear between two outside segments.
    beats_outside = (scores + transitions[0, 1:] + transitions[1:, 0] > 0).any(axis=1)
    candidate_ids = np.flatnonzero(
        beats_outside | np.isin(starts, ends) | np.isin(ends, starts)
    )
    boundaries = np.union1d(starts[candidate_ids], ends[candidate_ids])
    sources = np.searchsorted(boundaries, starts)
    targets = np.searchsorted(boundaries, ends)
    candidate_ids = candidate_ids[np.argsort(targets[candidate_ids], kind="stable")]
    candidates_by_end = np.split(
        candidate_ids,
        np.searchsorted(targets[candidate_ids], np.arange(1, len(boundaries))),
    )
    outgoing = np.zeros((len(boundaries) + 1, len(transitions)))
    label_backpointers, candidate_backpointers = np.zeros(
        (2, len(boundaries), len(transitions)), int
    )
    for node, node_candidates in zip(range(len(boundaries)), candidates_by_end):
        incoming = np.full(len(transitions), -np.inf)
        incoming[0] = outgoing[node - 1, 0]
        if len(node_candidates):
            path_scores = (
                outgoing[sources[node_candidates], 1:] + scores[node_candidates]
            )
            incoming[1:], candidate_backpointers[node, 1:] = (
                path_scores.max(axis=0),
                node_candidates[path_scores.argmax(axis=0)],
            )
        path_scores = incoming[:, None] + transitions
        outgoing[node], label_backpointers[node] = path_scores.max(
            axis=0
        ), path_scores.argmax(axis=0)

    best_path = []
    node = len(boundaries) - 1
    label = 0
    while node > 0:
        if label := label_backpointers[node, label]:
            best_path.append((int(candidate_backpointers[node, label]), int(label) - 1))
            node = sources[best_path[-1][0]]
        else:
            node -= 1
    return best_path[::-1]


def _iter_wavefronts(
    nodes: np.ndarray, distances: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch segments by their target node's distance into its region, so that all regions are processed together.

    Each batch holds the segment ids sorted by node, the start index of each node's group, and the distinct nodes.
    """
    order = np.lexsort((nodes, distances))
    for segment_ids in (
        np.split(order, np.flatnonzero(np.diff(distances[order])) + 1)
        if len(order)
        else ()
    ):
        unique_nodes, group_starts = np.unique(nodes[segment_ids], return_index=True)
        yield segment_ids, group_starts, unique_nodes
