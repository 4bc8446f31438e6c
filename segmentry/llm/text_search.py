"""Exact top-k BM25 search over an inverted index that is sharded by document.

Shards are built within each input partition, so neither texts nor postings are shuffled, and
posting lists are bounded by the shard size. All shards score with corpus-wide statistics, so
merging the per-shard top ``k`` gives the exact global top ``k``.

Terms are lower-cased words, split on ASCII whitespace and punctuation and identified by 64-bit
hashes. Each distinct query term that occurs ``tf`` times in a document adds to its score:

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean))

Edge cases: documents and queries with a null id or no terms are dropped and do not count towards
``N``. Neither is ever truncated. Duplicate documents are indexed and returned once per occurrence;
queries that share an id are merged into one query with all their terms. Scores are rounded to six
decimals, zero scores are dropped, and ties are broken by ascending id. Other columns are ignored,
and the result is empty if either input is empty.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.batches import (
    MB,
    lengths_to_offsets,
    split_batches,
    pack_binary,
    run_starts,
    iter_single_rows,
    unpack_binary,
    unpack_values,
)
from segmentry.llm.staging import sum_counters, search_in_blocks, materialize
from segmentry.llm.wand import Shard, TopDocuments
from segmentry.llm.words import SPLIT_AT_PUNCTUATION, hash_words
from segmentry.operators.ranking import top_k
from segmentry.schema import to_ddl

_SHARD_FIELDS = (
    "n_docs long, n_words long, doc_ids binary, doc_lengths binary, terms binary, "
    "list_sizes binary, posting_docs binary, posting_counts binary"
)
_HIT_FIELDS = {"query_id": "bigint", "doc_id": "bigint", "score": "double"}
_MAX_SHARD_DOCS = 8192
_QUERY_BATCH_SIZE = 128


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with packed term hashes in ``terms``, dropping rows that have no terms."""
    for chunk in split_batches(batches, "text", MB):
        hashes, lengths = hash_words(pc.utf8_lower(chunk["text"]), SPLIT_AT_PUNCTUATION)
        hashed = chunk.drop_columns("text").append_column(
            "terms", pack_binary(hashes, lengths)
        )
        yield hashed.filter(lengths > 0)


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a shard, ordering documents by most common term, then length, for homogeneous blocks."""
    hashes, lengths = unpack_binary(docs["terms"], np.uint64)
    occurrences, terms = pd.factorize(hashes, sort=True)
    max_term_counts = np.maximum.reduceat(
        np.bincount(occurrences)[occurrences], lengths_to_offsets(lengths)[:-1]
    )
    order = np.lexsort((lengths, max_term_counts))
    occurrences <<= 16
    occurrences |= np.repeat(np.argsort(order).astype(np.uint16), lengths)
    occurrences.sort()
    starts = run_starts(occurrences)
    postings = occurrences[starts]
    return pa.record_batch(
        {
            "n_docs": [len(docs)],
            "n_words": [len(hashes)],
            "doc_ids": pack_binary(docs["doc_id"].to_numpy()[order]),
            "doc_lengths": pack_binary(lengths[order]),
            "terms": pack_binary(terms),
            "list_sizes": pack_binary(np.bincount(postings >> 16).astype(np.int32)),
            "posting_docs": pack_binary(postings.astype(np.uint16)),
            "posting_counts": pack_binary(
                np.diff(starts, append=len(occurrences)).astype(np.int32)
            ),
        }
    )


@dataclass(frozen=True)
class TextIndex:
    """An inverted index stored as one shard per row, with corpus-wide statistics."""

    shards: DataFrame
    n_docs: int
    mean_length: float

    @classmethod
    def build(cls, docs: DataFrame, words_per_shard: int = 2**21) -> "TextIndex":
        """Index ``docs`` in a single pass. To persist the index, write out ``shards``."""
        shard_bytes = 8 * words_per_shard

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_bytes = -(-shard_bytes // _MAX_SHARD_DOCS)
            return map(
                _build_shard,
                split_batches(_hash_terms(batches), "terms", shard_bytes, row_bytes),
            )

        texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
        return cls.open(materialize(texts.mapInArrow(build_shards, _SHARD_FIELDS)))

    @classmethod
    def open(cls, shards: DataFrame) -> "TextIndex":
        """Open an index from stored shards, which may be a union of shards from several corpora."""
        n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
        return cls(shards, n_docs or 0, n_words / n_docs if n_docs else 1.0)

    def _document_frequencies(self, terms: Broadcast) -> np.ndarray:
        """Return each term's document frequency across shards, reading only term dictionaries."""

        def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_terms = pd.Index(terms.value)
            totals = np.zeros(len(query_terms), np.int64)
            for shard in iter_single_rows(batches):
                indices = query_terms.get_indexer(
                    unpack_values(shard["terms"], np.uint64)
                )
                totals[indices[indices >= 0]] += unpack_values(
                    shard["list_sizes"], np.int32
                )[indices >= 0]
            yield pa.record_batch(
                {"term": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        partial_counts = self.shards.select("terms", "list_sizes").mapInArrow(
            count_docs, "term long, n long"
        )
        return sum_counters(partial_counts, len(terms.value))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        words_per_block: int = 2**21,
    ) -> DataFrame:
        """Return the top ``k`` documents per query ``text`` as ``query_id, rank, doc_id, score``.

        The index is scanned once per block of queries totalling about ``words_per_block`` words.
        """
        mean_length = self.mean_length

        def search_block(
            block: pa.Table, broadcast: Callable[[object], Broadcast]
        ) -> DataFrame:
            hashes, lengths = unpack_binary(block["terms"], np.uint64)
            query_ids, query_codes = np.unique(block["query_id"], return_inverse=True)
            term_codes, terms = pd.factorize(hashes, sort=True)
            query_terms = np.sort(
                np.repeat(query_codes, lengths) * len(terms) + term_codes
            )
            query_terms = np.int32(
                np.divmod(query_terms[run_starts(query_terms)], len(terms))
            )
            broadcast_terms = broadcast(terms)
            doc_freqs = self._document_frequencies(broadcast_terms)
            idf = np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
            broadcast_queries = broadcast((query_ids, query_terms, idf))

            def search_shards(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                query_ids, (query_idx, term_idx), idf = broadcast_queries.value
                # Score thresholds carry over between the shards processed by the same task.
                top_docs = TopDocuments(len(query_ids), k)
                for row in iter_single_rows(batches):
                    shard = Shard(row, mean_length, k1, b)
                    posting_lists = shard.lists_of(broadcast_terms.value)[term_idx]
                    matched = np.flatnonzero(posting_lists >= 0)
                    batch_starts = run_starts(query_idx[matched] // _QUERY_BATCH_SIZE)
                    for batch in np.split(matched, batch_starts)[1:]:
                        shard.search(
                            top_docs,
                            query_idx[batch],
                            posting_lists[batch],
                            idf[term_idx[batch]],
                        )
                hit_idx = np.nonzero(top_docs.scores)
                hits = [
                    query_ids[hit_idx[0]],
                    top_docs.doc_ids[hit_idx],
                    top_docs.scores[hit_idx],
                ]
                yield pa.record_batch(hits, list(_HIT_FIELDS))

            hits = self.shards.mapInArrow(search_shards, to_ddl(_HIT_FIELDS))
            return top_k(hits, ["query_id"], "score DESC, doc_id", k)

        texts = queries.select(F.col("query_id").cast("long"), "text").dropna()
        hashed = texts.mapInArrow(_hash_terms, "query_id long, terms binary")
        n_words = F.length("terms") / 8
        fields = {**_HIT_FIELDS, "rank": "int"}
        results = search_in_blocks(
            hashed, n_words, words_per_block, search_block, fields
        )
        return results.select("query_id", "rank", "doc_id", "score")
