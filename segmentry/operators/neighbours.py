"""Nearest neighbour search by cosine similarity.

A *corpus* has a unique ``id`` and a non-zero ``vector`` of doubles. Neighbours are ordered by
cosine similarity to nine decimals, then by id. Data size affects the plan, never the result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.functions.vectors import (
    to_list_array,
    to_matrix,
    batch_udf,
    top_k_cosine,
    normalize_rows,
)
from segmentry.operators.vector_blocks import (
    BLOCK_ROWS,
    Block,
    find_top_k_hits,
    hit_schema,
    merge_top_k_hits,
    search_all_blocks,
)
from segmentry.operators.vector_cells import search_by_cells

MAX_BROADCAST_BYTES = 32 * 1024**2


def _collect_if_small(vectors_df: DataFrame, max_bytes: int) -> pa.Table | None:
    """Collect the ids and vectors if they are local or fit in ``max_bytes``, else return None."""
    size_sql = "coalesce(sum(8L * size(vector) + octet_length(string(id))), 0)"
    is_small = (
        vectors_df.isLocal() or vectors_df.selectExpr(size_sql).first()[0] <= max_bytes
    )
    return vectors_df.selectExpr("id", "vector").toArrow() if is_small else None


def with_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``neighbours``: ``(id, cosine)`` of the exact ``k`` nearest corpus rows to ``vector``.

    The array is null if the vector is null or the corpus is empty. A small corpus is broadcast,
    and a large one is partitioned into cells.
    """
    corpus_table = _collect_if_small(corpus, max_broadcast_bytes)
    if corpus_table is None:
        return search_by_cells(queries, corpus, k, reach=1.0)
    block = Block.of(corpus_table).first_copies(k) if corpus_table else None
    broadcast_corpus = queries.sparkSession.sparkContext.broadcast(
        block and tuple(block)
    )
    id_type = corpus.schema["id"].dataType.simpleString()

    @batch_udf(f"array<struct<id: {id_type}, cosine: double>>")
    def search(vectors: pa.Array) -> pa.Array:
        if broadcast_corpus.value is None or vectors.null_count == len(vectors):
            return pa.nulls(len(vectors))
        ids, matrix = broadcast_corpus.value
        _, indices, cosines = top_k_cosine(
            normalize_rows(to_matrix(vectors.drop_null())), matrix, k
        )
        hits = pa.StructArray.from_arrays(
            [ids.take(indices), pa.array(cosines)], ["id", "cosine"]
        )
        has_vector = vectors.is_valid().to_numpy(zero_copy_only=False)
        return to_list_array(hits, has_vector * min(k, len(ids)), empty_as_null=True)

    return queries.withColumn("neighbours", search("vector"))


def _explode_neighbours(neighbours_df: DataFrame, neighbours_sql: str) -> DataFrame:
    exploded_df = neighbours_df.selectExpr(
        "id", f"posexplode({neighbours_sql}) AS (place, hit)"
    )
    return exploded_df.selectExpr(
        "id", "place + 1 AS rank", "hit.id AS neighbour_id", "hit.cosine"
    )


def _exclude_self_matches(neighbours_df: DataFrame, k: int) -> DataFrame:
    return _explode_neighbours(
        neighbours_df, f"slice(filter(neighbours, other -> other.id <> id), 1, {k:d})"
    )


def exact_knn_self_join(
    corpus: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``id, rank, neighbour_id, cosine`` for each row's exact k-NN, excluding itself."""
    return _exclude_self_matches(search_all_blocks(corpus, k + 1, block_rows), k)


def approximate_knn_self_join(
    corpus: DataFrame, k: int, reach: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Approximate :func:`exact_knn_self_join` by probing nearby cells, trading recall for speed.

    Each row probes the cells whose boundary is within ``reach`` times the distance to the
    ``k``-th neighbour in its own cell. With a ``reach`` of 1 the result is exact.
    """
    return _exclude_self_matches(
        search_by_cells(corpus, corpus, k + 1, reach, block_rows), k
    )


def exact_knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``id, rank, neighbour_id, cosine`` for each query's exact ``k`` nearest corpus rows.

    A small query set is broadcast, so the corpus is scanned once without being shuffled.
    """
    query_table = _collect_if_small(queries, max_broadcast_bytes)
    if not query_table:
        neighbours_df = with_neighbours(
            queries, corpus, k, max_broadcast_bytes=max_broadcast_bytes
        )
        return _explode_neighbours(neighbours_df, "neighbours")
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        tuple(Block.of(query_table))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corpus_block = Block.of(pa.Table.from_batches([batch])).first_copies(k)
            yield from find_top_k_hits(
                Block(*broadcast_queries.value), corpus_block, k
            ).to_batches()

    hits_df = corpus.select("id", "vector").mapInArrow(
        search, hit_schema(queries, "id", corpus)
    )
    return merge_top_k_hits(hits_df, k).selectExpr(
        "query AS id", "rank", "id AS neighbour_id", "cosine"
    )
