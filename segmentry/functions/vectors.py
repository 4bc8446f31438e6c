"""Vector arithmetic on Arrow batches.

Spark has no built-in vector distance. ``zip_with`` with ``aggregate`` is interpreted element by
element, and joining rows to centroids requires a shuffle to regroup each row's distances.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a matrix (one point per row) and a centroid to one distance per point, NaN if undefined.
Metric = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Cosine similarities are compared at this precision so that floating-point error cannot break ties.
COSINE_DECIMALS = 9

_MAX_MATMUL_CELLS = 2**22
# Larger chunks use more memory without speeding up the matrix multiplication.
_MAX_MATMUL_ROWS = 256


def batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that creates an Arrow UDF that is evaluated only once per row.

    The wrapped functions are deterministic. They are marked nondeterministic only to stop the
    optimizer from duplicating the call in every filter on its result.
    """
    return lambda function: F.arrow_udf(function, return_type).asNondeterministic()


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(
    values: pa.Array, lengths: np.ndarray, empty_as_null: bool = False
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    null_mask = pa.array(lengths == 0) if empty_as_null else None
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def group_indices_by_key(keys: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each distinct key in a batch with its row indices."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    for code, key in enumerate(encoded.dictionary.to_pylist()):
        yield key, np.flatnonzero(codes == code)


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split rows into small slices of at most a few million cells, given ``n_columns`` per row."""
    step = min(_MAX_MATMUL_ROWS, max(1, _MAX_MATMUL_CELLS // n_columns))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def squared_euclidean(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to ``centre``."""
    diffs = points - centre
    return np.einsum("ij,ij->i", diffs, diffs)


def euclidean(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to ``centre``."""
    return np.sqrt(squared_euclidean(points, centre))


def manhattan(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the Manhattan distance from each point to ``centre``."""
    return np.abs(points - centre).sum(axis=1)


def cosine(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the cosine distance from each point to ``centre``, or NaN if either vector is zero."""
    norm_products = np.linalg.norm(points, axis=1) * np.linalg.norm(centre)
    return 1.0 - np.einsum("ij,j->i", points, centre) / np.where(
        norm_products > 0, norm_products, np.nan
    )


METRICS: dict[str, Metric] = {
    "euclidean": euclidean,
    "manhattan": manhattan,
    "cosine": cosine,
}


def rounded_metric(metric: Metric, decimals: int) -> Metric:
    """Wrap ``metric`` to round its result so that floating-point error cannot break ties."""
    return lambda points, centre: np.round(metric(points, centre), decimals) + 0.0


def distance_matrix(
    points: np.ndarray, centroids: np.ndarray, metric: Metric
) -> np.ndarray:
    """Compute pairwise distances, with one row per point and one column per centroid.

    Distances are computed per centroid rather than through a matrix product, so identical centroids
    tie exactly and a point equal to a centroid has a distance of exactly 0.
    """
    return np.column_stack([metric(points, centroid) for centroid in centroids])


def top_k_cosine(queries: np.ndarray, corpus: np.ndarray, k: int) -> list[np.ndarray]:
    """Find the top ``k`` corpus rows by cosine similarity for each unit-length query.

    Returns query indices, corpus indices and similarities, with each query's best match first.
    A float32 matrix product prunes all but a few candidates, using a margin larger than its
    worst-case rounding error. Candidates are reranked in float64, with ties going to the lower index.
    """
    k = min(k, len(corpus))
    corpus_f32 = corpus.astype(np.float32)
    margin = 4 * corpus.shape[1] * np.finfo(np.float32).eps
    block_starts = np.arange(0, len(corpus), max(1, len(corpus) // (8 * k)))
    matches = []
    for chunk in row_slices(len(queries), len(corpus)):
        approx_scores = queries[chunk].astype(np.float32) @ corpus_f32.T
        # The k-th largest block maximum is a lower bound on the row's k-th largest score.
        lower_bounds = np.partition(
            np.maximum.reduceat(approx_scores, block_starts, axis=1), -k, axis=1
        )[:, [-k]]
        rows, columns = np.divmod(
            np.flatnonzero(approx_scores >= lower_bounds - margin), len(corpus)
        )
        candidates, inverse = np.unique(columns, return_inverse=True)
        similarities = (queries[chunk] @ corpus[candidates].T)[rows, inverse]
        order = np.lexsort((columns, -similarities.round(COSINE_DECIMALS), rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append((rows[top_k] + chunk.start, columns[top_k], similarities[top_k]))
    return [np.concatenate(parts) for parts in zip(*matches)]
