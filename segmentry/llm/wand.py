"""Block-max WAND over one shard of an inverted index, vectorized across a batch of queries.

Each query has a non-decreasing threshold: the score of its current k-th best document. Short
(leading) posting lists are scored up front, and long (lagging) lists are deferred. The shard is
processed block by block. A document is a *pivot* if its score from the leading lists plus the block
maxima of all lagging lists reaches the threshold. A query skips blocks without a pivot and never
reads its lagging lists for them. In the remaining blocks, documents are scored in full.

The upper bounds never underestimate a score, so results match exhaustive scoring. Processing whole
blocks instead of advancing one cursor at a time keeps the work inside numpy.
"""

import numpy as np
import pyarrow as pa

from segmentry.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    unpack_values,
)

# Scores are rounded before comparison so that summation order cannot affect tie-breaking.
SCORE_DECIMALS = 6
BLOCK_DOCS = 64
LAGGING_LISTS = 512

_MIN_SCORE = 10.0**-SCORE_DECIMALS


class TopDocuments:
    """Running top ``k`` scores and document ids per query, best first; empty slots score 0."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k))
        self.doc_ids = np.zeros((n_queries, k), np.int64)

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return the unrounded score needed to tie with each query's k-th result."""
        return np.maximum(self.scores[queries, -1], _MIN_SCORE) - 0.6 * _MIN_SCORE

    def offer(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge candidates into each query's top ``k``, breaking ties by the smaller id."""
        updated_queries = np.unique(queries)
        k = self.scores.shape[1]
        queries = np.append(np.repeat(updated_queries, k), queries)
        scores = np.append(self.scores[updated_queries], scores.round(SCORE_DECIMALS))
        doc_ids = np.append(self.doc_ids[updated_queries], doc_ids)
        order = np.lexsort((doc_ids, -scores, queries))
        top_idx = order[run_starts(queries[order])[:, None] + np.arange(k)]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_idx],
            doc_ids[top_idx],
        )


class Shard:
    """A deserialized shard; BM25 impacts and block maxima use the global mean document length."""

    def __init__(
        self, row: pa.RecordBatch, mean_doc_length: float, k1: float, b: float
    ):
        self.doc_ids = unpack_values(row["doc_ids"], np.int64)
        self.terms = unpack_values(row["terms"], np.uint64)
        self._sizes = unpack_values(row["list_sizes"], np.int32)
        self._starts = lengths_to_offsets(self._sizes)
        self._docs = unpack_values(row["posting_docs"], np.uint16)
        self._counts = unpack_values(row["posting_counts"], np.int32)
        self._norms = k1 * (
            1 - b + b * unpack_values(row["doc_lengths"], np.int64) / mean_doc_length
        )
        self._k1 = k1
        self.n_blocks = -(-len(self.doc_ids) // BLOCK_DOCS)

        # Defer a list only if it has more postings than there are blocks to skip.
        longest = np.argsort(-self._sizes)[:LAGGING_LISTS]
        longest = longest[self._sizes[longest] > self.n_blocks]
        self._lag_rows = np.full(len(self.terms), -1, np.int16)
        self._lag_rows[longest] = np.arange(len(longest))
        docs, impacts = self._postings(longest)
        rows = np.repeat(self._lag_rows[longest], self._sizes[longest])
        self._blocks = np.zeros((self.n_blocks, len(longest), BLOCK_DOCS))
        self._blocks[docs // BLOCK_DOCS, rows, docs % BLOCK_DOCS] = impacts
        self._block_maxima = self._blocks.max(axis=2).T

    def _postings(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        posting_idx = concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        docs = self._docs[posting_idx].astype(np.int64)
        term_freqs = self._counts[posting_idx]
        return docs, (self._k1 + 1) * term_freqs / (term_freqs + self._norms[docs])

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is not in this shard."""
        positions = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[positions] == terms, positions, -1)

    def search(
        self,
        top_docs: TopDocuments,
        queries: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> int:
        """Merge competitive documents into ``top_docs``; return the (query, block) pairs scored.

        The three parallel arrays hold one (query, posting list, term weight) triple per entry.
        The return value is a count that excludes skipped blocks.
        """
        queries, query_idx = np.unique(queries, return_inverse=True)
        is_lagging = self._lag_rows[list_ids] >= 0
        lagging_weights = np.zeros((len(queries), self._blocks.shape[1]))
        lagging_weights[query_idx[is_lagging], self._lag_rows[list_ids[is_lagging]]] = (
            weights[is_lagging]
        )

        n_slots = self.n_blocks * BLOCK_DOCS
        n_postings = self._sizes[list_ids[~is_lagging]]
        slots, impacts = self._postings(list_ids[~is_lagging])
        slots += np.repeat(query_idx[~is_lagging] * n_slots, n_postings)
        impacts *= np.repeat(weights[~is_lagging], n_postings)
        leading_scores = np.bincount(slots, impacts, len(queries) * n_slots)
        leading_scores = leading_scores.reshape(len(queries), self.n_blocks, BLOCK_DOCS)
        upper_bounds = leading_scores.max(axis=2) + lagging_weights @ self._block_maxima

        n_visited = 0
        k = min(top_docs.scores.shape[1], BLOCK_DOCS)
        # Visit the blocks with the highest upper bounds first to raise the thresholds early.
        for block in np.argsort(-upper_bounds.sum(axis=0)):
            thresholds = top_docs.thresholds(queries)
            active_idx = np.flatnonzero(upper_bounds[:, block] >= thresholds)
            n_visited += len(active_idx)
            scores = (
                leading_scores[active_idx, block]
                + lagging_weights[active_idx] @ self._blocks[block]
            )
            kth_in_block = np.partition(scores, -k, axis=1)[:, -k] - 2 * _MIN_SCORE
            cutoffs = np.maximum(thresholds[active_idx], kth_in_block)
            hits, docs = np.divmod(
                np.flatnonzero(scores >= cutoffs[:, None]), BLOCK_DOCS
            )
            doc_ids = self.doc_ids[block * BLOCK_DOCS + docs]
            top_docs.offer(queries[active_idx[hits]], scores[hits, docs], doc_ids)
        return n_visited
