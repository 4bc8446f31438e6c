"""An n-gram model represented as a weighted automaton with failure (backoff) arcs.

Each state is a history seen in training; the root is the empty history. An arc consumes one word,
is weighted by its smoothed log10 probability, and leads to the longest history that is a state. A
state's failure arc drops its oldest word and is weighted by the log10 of the backoff mass.

    P(w | h) = (c(h w) + m(h) P(w | h without its oldest word)) / (c(h) + m(h))

This is Dirichlet smoothing. The prior strength ``m(h) = prior * sqrt(c(h))`` scales with the
expected number of distinct words after ``h``. The root uses add-one smoothing.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT = 0

_LANE_TOKENS = 32
# Process nearby lanes together so that their tokens and arcs stay in the CPU cache.
_CHUNK_TOKENS = 2**16


class NGrams(NamedTuple):
    """N-grams of a single order n > 1. ``histories`` and ``suffixes`` index the (n-1)-grams."""

    counts: np.ndarray
    last_words: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """Backoff automaton built from n-gram counts. Zero-count n-grams get no states or arcs."""

    def __init__(
        self,
        word_counts: np.ndarray,
        root_probabilities: np.ndarray,
        higher_orders: Iterable[NGrams],
        order: int,
        end: int,
        prior: float,
    ):
        self._order = order
        self._n_words = len(word_counts)
        self._root_weights = np.log10(root_probabilities)
        failure_targets = [[ROOT]]
        failure_weights = [[0.0]]
        arc_keys = [np.zeros(0, np.int64)]
        arc_weights = [np.zeros(0)]
        targets_by_order = []

        counts = word_counts
        probabilities = root_probabilities
        # An n-gram shares its suffix's target state until the next order gives it its own state.
        self._root_targets = targets = np.full(len(counts), ROOT, np.int32)
        is_state = counts > 0
        for ngrams in higher_orders:
            prior_strengths = prior * np.sqrt(np.maximum(counts, 1))
            n_states = sum(map(len, failure_targets))
            failure_targets.append(targets[is_state])
            failure_weights.append(
                np.log10((prior_strengths / (counts + prior_strengths))[is_state])
            )
            targets[is_state] = n_states + np.arange(np.count_nonzero(is_state))

            pseudocounts = (
                prior_strengths[ngrams.histories] * probabilities[ngrams.suffixes]
            )
            probabilities = (ngrams.counts + pseudocounts) / (counts + prior_strengths)[
                ngrams.histories
            ]
            is_seen = ngrams.counts > 0
            arc_keys.append(
                self._arc(
                    targets[ngrams.histories[is_seen]], ngrams.last_words[is_seen]
                )
            )
            arc_weights.append(np.log10(probabilities[is_seen]))
            counts = ngrams.counts
            targets = targets[ngrams.suffixes]
            targets_by_order.append((targets, is_seen))
            # Reset the history at document boundaries, keeping only the end token itself.
            is_state = is_seen & (ngrams.last_words != end)

        self._failures = np.concatenate(failure_targets)
        self._failure_weights = np.concatenate(failure_weights)
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._arc_weights = np.concatenate(arc_weights)
        self._arc_targets = np.concatenate(
            [np.int32([]), *(states[mask] for states, mask in targets_by_order)]
        )

    def _arc(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off as needed. Return the next states and weights."""
        targets = self._root_targets[words]
        weights = self._root_weights[words]
        backoff_weights = np.zeros(len(words))
        lanes = np.flatnonzero(states != ROOT)
        states = states[lanes]
        while len(lanes):
            arc_indices = self._arcs.get_indexer(self._arc(states, words[lanes]))
            matched = np.flatnonzero(arc_indices >= 0)
            unmatched = np.flatnonzero(arc_indices < 0)
            targets[lanes[matched]] = self._arc_targets[arc_indices[matched]]
            weights[lanes[matched]] = self._arc_weights[arc_indices[matched]]
            backoff_weights[lanes[unmatched]] += self._failure_weights[
                states[unmatched]
            ]
            states = self._failures[states[unmatched]]
            lanes = lanes[unmatched][states != ROOT]
            states = states[states != ROOT]
        return targets, weights + backoff_weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of every token in a single left-to-right pass.

        The pass is vectorized by splitting the tokens into fixed-length lanes. Each lane starts at
        the root with ``order - 1`` warm-up tokens, which reproduces the previous lane's final state.
        """
        weights = np.empty(len(tokens))
        for chunk_start in range(0, len(tokens), _CHUNK_TOKENS):
            lane_starts = np.arange(
                chunk_start, min(chunk_start + _CHUNK_TOKENS, len(tokens)), _LANE_TOKENS
            )
            states = np.full(len(lane_starts), ROOT)
            for offset in range(1 - self._order, _LANE_TOKENS):
                lanes = slice(*np.searchsorted(lane_starts + offset, [0, len(tokens)]))
                positions = lane_starts[lanes] + offset
                states[lanes], step_weights = self.step(
                    states[lanes], tokens[positions]
                )
                if offset >= 0:
                    weights[positions] = step_weights
        return weights
