"""Text embeddings with pluggable encoders.

An encoder is a function that takes a DataFrame and the name of its text column. It may fit on that
column, and returns a ``Column`` containing each row's vector.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import has_words, words
from segmentry.functions.vectors import to_list_array, batch_udf, normalize_rows
from segmentry.operators.bounded import collect_model

Encoder = Callable[[DataFrame, str], Column]
# A loaded model that maps a list of texts to a matrix with one row per text.
SentenceModel = Callable[[list[str]], np.ndarray]

DIMENSIONS = 512
FREQUENCY_BUCKETS = 2**18


def hashed_words(frame: DataFrame, text: str, dimensions: int = DIMENSIONS) -> Column:
    """Encode each text's distinct words with IDF-weighted feature hashing; no model is required.

    Document frequencies are counted per hash bucket, so the fitted state has a fixed size regardless
    of the vocabulary. Each word contributes to one dimension with a pseudo-random sign, which keeps
    unrelated texts nearly orthogonal even when they are long enough to populate every dimension.
    """
    hashes = F.array_distinct(F.transform(words(text), lambda word: F.xxhash64(word)))
    bucket = F.pmod("hash", F.lit(FREQUENCY_BUCKETS)).alias("bucket")
    counts_df = frame.select(F.explode(hashes).alias("hash")).groupBy(bucket).count()
    bucket_counts = collect_model(counts_df, "hash buckets")
    doc_freqs = np.zeros(FREQUENCY_BUCKETS)
    doc_freqs[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    idf_weights = np.sqrt(1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs)))
    idf_broadcast = frame.sparkSession.sparkContext.broadcast(idf_weights)

    @batch_udf("array<float>")
    def vectorize_udf(hash_lists: pa.Array) -> pa.Array:
        flat_hashes = hash_lists.flatten().to_numpy()
        lengths = pc.list_value_length(hash_lists).to_numpy()
        flat_indices = (
            np.repeat(np.arange(len(hash_lists)), lengths) * dimensions
            + (flat_hashes >> 32) % dimensions
        )
        weights = idf_broadcast.value[flat_hashes % FREQUENCY_BUCKETS]
        signed, unsigned = (
            np.bincount(flat_indices, addends, len(hash_lists) * dimensions).reshape(
                -1, dimensions
            )
            for addends in (np.copysign(weights, flat_hashes), weights)
        )
        # Signed weights can cancel to a zero vector in short texts; fall back to unsigned weights.
        sums = np.where(signed.any(axis=1, keepdims=True), signed, unsigned)
        values = normalize_rows(sums[lengths > 0]).astype(np.float32).ravel()
        return to_list_array(
            pa.array(values), (lengths > 0) * dimensions, empty_as_null=True
        )

    return vectorize_udf(hashes)


def make_pretrained_encoder(
    load_model: Callable[[], SentenceModel], batch_size: int = 64
) -> Encoder:
    """Create an encoder from a user-supplied model, such as a neural sentence encoder.

    ``load_model`` is called once per task. Texts are deduplicated within each Arrow batch and
    encoded in mini-batches of ``batch_size``, sorted by length to minimise padding.
    """

    @batch_udf("array<float>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            unique_texts = sorted(texts.drop_null().unique().to_pylist(), key=len)
            vectors = []
            for start in range(0, len(unique_texts), batch_size):
                mini_batch = unique_texts[start : start + batch_size]
                vectors.extend(
                    np.asarray(model(mini_batch), np.float32).reshape(
                        len(mini_batch), -1
                    )
                )
            indices = pc.index_in(texts, pa.array(unique_texts, texts.type))
            yield pa.array(vectors, pa.list_(pa.float32())).take(indices)

    return lambda frame, text: encode_udf(F.when(has_words(text), F.col(text)))


def embed(frame: DataFrame, text: str, encoder: Encoder = hashed_words) -> DataFrame:
    """Add ``has_text`` and an ``embedding`` of the full text, which is null if it has no words."""
    has_text = has_words(text)
    vector = F.when(has_text, encoder(frame, text).cast("array<float>"))
    return frame.withColumns({"has_text": has_text, "embedding": vector})
