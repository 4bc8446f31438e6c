"""Score texts with an n-gram backoff automaton trained on the corpus itself.

The model stores every n-gram of the training texts, so it grows with the corpus and does not fit
on one machine. The corpus is therefore split into blocks of about a million tokens. Each block
receives the corpus-wide counts of its own n-grams, builds the part of the automaton reachable from
its texts, and traverses it. The scores equal those of the full automaton. Words and n-grams are
identified by 64-bit hashes.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending one end
token. The end token also serves as the context for a text's first word.

Edge cases: a null, empty or blank text consists of the end token only. A very long text gets its
own block. Every row is scored and counted, including duplicates and rows with a null id. Rows whose
training condition is null are scored but not trained on. With no training rows, every score is 0.
Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import to_list_array
from segmentry.llm.automaton import BackoffAutomaton, NGrams
from segmentry.llm.batches import (
    MB,
    lengths_to_offsets,
    split_batches,
    distinct,
    pack_binary,
    concat_ranges,
    unpack_values,
)
from segmentry.llm.corpus_counts import (
    FAN_OUT,
    KEYS_PER_SHARD,
    decode_response_counts,
    compute_corpus_counts,
)
from segmentry.llm.staging import materialize
from segmentry.llm.words import extend, hash_words

_END_TOKEN_HASH = np.uint64(1)
# Small enough for a batch of hashes to stay in the CPU cache through every mixing step.
_HASH_BATCH_SIZE = 2**13
_BLOCK_FIELDS = (
    "doc_ids array<long>, n_tokens binary, trains binary, words binary, tokens binary, "
    "n_all long, n_training long"
)
_SCORE_FIELDS = (
    "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a batch of texts into one row: a vocabulary of word hashes and token indices into it."""
    hashes, n_words = hash_words(docs["text"])
    tokens, vocab = pd.factorize(
        np.insert(hashes, lengths_to_offsets(n_words), _END_TOKEN_HASH)
    )
    # Assign small ids to frequent words so that the tokens compress well.
    by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
    n_tokens = n_words + 1
    is_training = docs["trains"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], [len(docs)]),
            "n_tokens": pack_binary(n_tokens),
            "trains": pack_binary(is_training),
            "words": pack_binary(vocab[by_frequency]),
            "tokens": pack_binary(np.argsort(by_frequency).astype(np.int32)[tokens]),
            "n_all": [n_tokens.sum()],
            "n_training": [n_tokens[is_training].sum()],
        }
    )


class _Block:
    """A deserialized block. ``tokens`` starts with an extra end token that belongs to no text."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.words = unpack_values(row["words"], np.uint64)
        self.tokens = unpack_values(row["tokens"], np.int32)
        self.n_tokens = unpack_values(row["n_tokens"], np.int64)
        self.trains = unpack_values(row["trains"], bool)

    def gram_keys(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for order 1, 2 and so on."""
        keys = hashes = self.words.take(self.tokens)
        while True:
            yield keys
            keys = np.append(np.uint64(0), keys[:-1])
            for start in range(0, len(keys), _HASH_BATCH_SIZE):
                batch = slice(start, start + _HASH_BATCH_SIZE)
                keys[batch] = extend(keys[batch], hashes[batch])

    def counted(self, order: int) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram contained in a single training text."""
        n_incomplete = np.minimum(self.n_tokens, max(order - 2, 0))
        mask = np.repeat(self.trains, self.n_tokens)
        mask[concat_ranges(lengths_to_offsets(self.n_tokens)[:-1], n_incomplete)] = (
            False
        )
        return np.append(False, mask)


def _count_block_ngrams(
    order: int, row: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes and counts. Unigrams are already unique, so are only sorted."""
    block = _Block(row)
    if order == 1:
        counts = np.bincount(block.tokens[block.counted(1)], minlength=len(block.words))
        unique_idx, _ = distinct(block.words)
        return block.words[unique_idx], counts[unique_idx]
    keys = next(islice(block.gram_keys(), order - 1, None))
    unique_idx, inverse = distinct(keys)
    return keys[unique_idx], np.bincount(
        inverse[block.counted(order)], minlength=len(unique_idx)
    )


def _score_block(
    row: pa.Table,
    responses: pa.Table,
    order: int,
    prior: float,
    n_training: int,
    n_words: int,
) -> pa.Table:
    block = _Block(row)

    def get_counts(n: int) -> np.ndarray:
        return decode_response_counts(responses.filter(pc.equal(responses["order"], n)))

    def iter_higher_orders() -> Iterator[NGrams]:
        lower_ids = block.tokens.astype(np.intp)
        for n, keys in enumerate(islice(block.gram_keys(), 1, order), 2):
            unique_idx, inverse = distinct(keys)
            # Text order improves locality: an n-gram is near its sub-grams and the next one read.
            is_selected = np.zeros(len(keys), bool)
            is_selected[unique_idx] = True
            selected = np.flatnonzero(is_selected)
            counts = get_counts(n).take(inverse[selected])
            yield NGrams(
                counts,
                block.tokens[selected],
                lower_ids[selected - 1],
                lower_ids[selected],
            )
            if n < order:
                lower_ids = (np.cumsum(is_selected) - 1)[unique_idx].take(inverse)

    word_counts = get_counts(1)[distinct(block.words)[1]]
    base_probs = (word_counts + 1) / (n_training + n_words + 1)
    automaton = BackoffAutomaton(
        word_counts, base_probs, iter_higher_orders(), order, block.tokens[0], prior
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], lengths_to_offsets(block.n_tokens)[:-1])

    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "trains": block.trains,
            "n_tokens": block.n_tokens,
            "n_known": sum_per_text(np.sign(word_counts)[block.tokens]),
            "train_tokens": np.full(len(block.trains), n_training),
            "base_score": sum_per_text(np.log10(base_probs)[block.tokens]),
            "score": sum_per_text(automaton.traverse(block.tokens)),
        }
    )


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    prior: float = 16.0,
    block_bytes: int = 5 * MB,
    keys_per_shard: int = KEYS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score all rows.

    Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens), and the text's log10 probability under the add-one
    unigram model (``base_score``) and under the automaton (``score``). Block and shard sizes bound
    a task's memory, and ``fan_out`` bounds the rows it emits; none of them affects the results.
    N-gram orders are counted sequentially to limit disk usage.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order must be at least 1 and the prior above 0")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_block, split_batches(batches, "text", block_bytes))

    def score_group(row: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(row, responses, order, prior, n_training, n_words)

    is_training = F.coalesce(trains, F.lit(False)).alias("trains")
    texts = docs.select(F.col("doc_id").cast("long"), "text", is_training)
    blocks = texts.mapInArrow(build_blocks, _BLOCK_FIELDS)
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_total, n_training = (
        n or 0 for n in blocks.agg(F.sum("n_all"), F.sum("n_training")).first()
    )

    def compute_responses(n: int) -> DataFrame:
        responses = compute_corpus_counts(
            blocks, partial(_count_block_ngrams, n), n_total, keys_per_shard, fan_out
        )
        return responses.withColumn("order", F.lit(n))

    responses = compute_responses(1)
    n_words = responses.agg(F.sum("n_counted")).first()[0] or 0
    for n in range(2, order + 1):
        responses = responses.union(compute_responses(n))
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_group, _SCORE_FIELDS)
