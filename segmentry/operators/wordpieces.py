"""Text encoding with a pretrained subword vocabulary.

The vocabulary has a fixed size and is broadcast, so encoding needs no shuffle. Spark splits texts
into words; each task then tokenizes every distinct word once and keeps the results in an LRU cache.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from segmentry.functions.text import words
from segmentry.functions.vectors import (
    to_list_array,
    to_matrix,
    batch_udf,
    normalize_rows,
)
from segmentry.operators.bounded import collect_model

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_INDEX = -1
UNKNOWN_SCORE = -100.0
WORD_CACHE_SIZE = 2**17
# Tokens use many times the memory of their text, so each batch is processed in small chunks.
WORDS_PER_BATCH = 2**15

# Maps each piece to (index, score), and each prefix that is not itself a piece to None.
Vocabulary = dict[str, tuple[int, float] | None]


def build_prefix_vocabulary(
    pieces: Sequence[str], scores: Sequence[float]
) -> Vocabulary:
    """Build a lookup of pieces and their prefixes, which let the tokenizer stop searching early."""
    prefixes = {piece[:end]: None for piece in pieces for end in range(1, len(piece))}
    return prefixes | dict(zip(pieces, enumerate(scores)))


def tokenize_word(word: str, vocabulary: Vocabulary) -> list[int]:
    """Return the piece indices of the segmentation of ``word`` with the highest total score.

    The word is scanned right to left, which breaks ties in favour of longer leading pieces.
    An out-of-vocabulary character may be emitted on its own as :data:`UNKNOWN_INDEX`.
    """
    text = WORD_START + word
    length = len(text)
    best_score = [0.0] * (length + 1)
    first_piece = [(UNKNOWN_INDEX, start + 1) for start in range(length)]
    for start in reversed(range(length)):
        best_score[start] = (
            -np.inf
            if vocabulary.get(text[start])
            else UNKNOWN_SCORE + best_score[start + 1]
        )
        for end in range(start + 1, length + 1):
            if text[start:end] not in vocabulary:
                break
            piece = vocabulary[text[start:end]]
            if piece and piece[1] + best_score[end] >= best_score[start]:
                best_score[start], first_piece[start] = piece[1] + best_score[end], (
                    piece[0],
                    end,
                )
    piece_indices, start = [], 0
    while start < length:
        piece_index, start = first_piece[start]
        piece_indices.append(piece_index)
    return piece_indices


class _Tokens(NamedTuple):
    """The flattened tokens of a batch, in order, as parallel arrays of row and piece indices."""

    n_texts: int
    rows: np.ndarray
    positions: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into chunks that exceed ``WORDS_PER_BATCH`` words by at most one text."""
    for texts in batches:
        sizes = pc.list_value_length(texts).to_numpy() + 1
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // WORDS_PER_BATCH, return_index=True
        )
        yield from (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def _tokenize_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[_Tokens]:
    @lru_cache(WORD_CACHE_SIZE)
    def tokenize_to_bytes(word: str) -> bytes:
        return array("i", tokenize_word(word, vocabulary)).tobytes()

    for texts in _split_batches(batches):
        encoded_words = texts.flatten().dictionary_encode()
        token_bytes = list(
            map(
                tokenize_to_bytes,
                encoded_words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        piece_indices = np.frombuffer(b"".join(token_bytes), np.intc)
        lengths = (
            np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))
            // piece_indices.itemsize
        )
        tokens = to_list_array(pa.array(piece_indices), lengths).take(
            encoded_words.indices
        )
        word_rows = np.repeat(np.arange(len(texts)), pc.list_value_length(texts))
        token_rows = np.repeat(word_rows, pc.list_value_length(tokens))
        yield _Tokens(len(texts), token_rows, tokens.flatten().to_numpy())


def _sum_and_normalize(tokens: _Tokens, weights_by_dim: np.ndarray) -> pa.Array:
    """Return the L2-normalised sum of each text's known token weights, or null if the sum is zero."""
    is_known = tokens.positions != UNKNOWN_INDEX
    rows = tokens.rows[is_known]
    piece_indices = tokens.positions[is_known].astype(np.intp)
    sums = np.column_stack(
        [np.bincount(rows, w[piece_indices], tokens.n_texts) for w in weights_by_dim]
    )
    has_vector = sums.any(axis=1)
    values = pa.array(normalize_rows(sums[has_vector]).ravel())
    return to_list_array(values, has_vector * len(weights_by_dim), empty_as_null=True)


class PieceEncoder:
    """Tokenizer and sentence encoder built from a table of ``piece_id, piece, score, weights``."""

    def __init__(self, pieces_df: DataFrame):
        table = collect_model(pieces_df, "word pieces")
        if not table.num_rows:
            raise ValueError("the encoder has no word pieces")
        vocabulary = build_prefix_vocabulary(
            table["piece"].to_pylist(), table["score"].to_pylist()
        )
        weights = to_matrix(table["weights"].combine_chunks()).astype(np.float64)
        self._assets = pieces_df.sparkSession.sparkContext.broadcast(
            (vocabulary, table["piece_id"].to_numpy(), np.ascontiguousarray(weights.T))
        )

    def tokens(self, text: Column | str) -> Column:
        """Return the ``piece_id`` of every token in the text, with null for unknown characters."""
        broadcast_model = self._assets

        @batch_udf("array<bigint>")
        def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, piece_ids, _ = broadcast_model.value
            for tokens in _tokenize_batches(batches, vocabulary):
                values = pa.array(
                    piece_ids[tokens.positions], mask=tokens.positions == UNKNOWN_INDEX
                )
                yield to_list_array(values, tokens.counts())

        return tokenize_udf(words(text))

    def encode(self, df: DataFrame, text: str = "summary") -> DataFrame:
        """Add ``n_tokens`` and ``embedding``, the L2-normalised sum of the token weights.

        The embedding is null if no token is in the vocabulary or the weights sum to zero.
        """
        broadcast_model = self._assets

        @batch_udf("struct<n_tokens: int, embedding: array<double>>")
        def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, _, weights_by_dim = broadcast_model.value
            for tokens in _tokenize_batches(batches, vocabulary):
                fields = [
                    pa.array(tokens.counts(), pa.int32()),
                    _sum_and_normalize(tokens, weights_by_dim),
                ]
                yield pa.StructArray.from_arrays(fields, ["n_tokens", "embedding"])

        encoded_df = df.withColumn("_encoded", embed_udf(words(text)))
        return encoded_df.select(*df.columns, "_encoded.*")
