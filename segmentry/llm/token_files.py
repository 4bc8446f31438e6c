"""On-disk format for a tokenized corpus, Huffman-coded by token frequency.

    documents/part-*.parquet   sorted by ``doc_id`` within and across files. Each row has ``start``
                               (its token offset in the corpus), ``n_tokens``, the encoded
                               ``bits``, and the bit offset of every block in ``checkpoints``.
    code.json                  each token id's code length, and the tokens per block; written last.

Parquet is only the container. It allows safe commits of retried tasks on any file system, and lets
readers skip to a document id or token offset.

Edge cases: a null or empty text is stored as just the end token. A very long text is a single row
with many blocks. No rows are dropped: null ids sort first, and rows with duplicate ids are ordered
by ``bits``. Other columns are ignored, and empty input produces an empty corpus.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.functions.vectors import to_list_array
from segmentry.llm.batches import (
    MB,
    lengths_to_offsets,
    split_batches,
    pack_binary,
    unpack_binary,
    unpack_values,
)
from segmentry.llm.huffman import CanonicalHuffmanCode, code_lengths
from segmentry.llm.staging import sum_counters, materialize
from segmentry.llm.tokens import CHUNK_BYTES, ID_TYPE, Encoder
from segmentry.sources.files import HadoopFileSystem

MAX_FILES = 100_000

_ENCODED_FIELDS = "n_tokens long, checkpoints array<long>, bits binary"
_SAMPLES_PER_FILE = 50
_FILE_OPTIONS = {"compression": "none", "parquet.block.size": str(16 * MB)}


def _tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", CHUNK_BYTES):
            ids, n_tokens = encoder.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "ids": pack_binary(ids, n_tokens),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return materialize(
        texts.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary")
    )


def _sample_file_bounds(tokenized: DataFrame, tokens_per_file: int) -> np.ndarray:
    """Return the lowest ``doc_id`` of each file after the first. Sampling only affects file sizes."""
    total_tokens = tokenized.agg(F.sum("n_tokens")).first()[0] or 1
    n_files = min(-(-total_tokens // tokens_per_file), MAX_FILES)
    sample_prob = F.col("n_tokens") * (n_files * _SAMPLES_PER_FILE / total_tokens)
    sample = tokenized.filter(F.rand(0) < sample_prob).select("doc_id").dropna()
    ids = np.sort(sample.toArrow()["doc_id"].to_numpy())
    return (
        np.unique(ids[np.arange(1, n_files) * len(ids) // n_files]) if len(ids) else ids
    )


def _assign_files(doc_ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    min_id = np.iinfo(np.int64).min
    return np.searchsorted(
        bounds, doc_ids.fill_null(min_id).to_numpy(), "right"
    ).astype(np.int32)


def _count_tokens(
    tokenized: DataFrame, encoder: Encoder, bounds: np.ndarray
) -> list[np.ndarray]:
    """Count tokens per token id and per file. Each task emits its partial counts once."""
    n_ids = encoder.n_ids
    id_type = encoder.id_type
    n_counters = encoder.n_ids + len(bounds) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_counters, np.int64)
        for chunk in split_batches(batches, "ids", CHUNK_BYTES):
            totals[:n_ids] += np.bincount(
                unpack_values(chunk["ids"], id_type), minlength=n_ids
            )
            np.add.at(
                totals,
                n_ids + _assign_files(chunk["doc_id"], bounds),
                chunk["n_tokens"],
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = tokenized.mapInArrow(count_partition, "counter long, n long")
    return np.split(sum_counters(partial_counts, n_counters), [n_ids])


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    tokens_per_file: int = 2**24,
) -> None:
    """Tokenize ``docs`` once, build a Huffman code from the token counts, and write a new corpus.

    Documents are compressed before sorting to minimize the data moved by the single shuffle.
    """
    tokenized = _tokenize(docs, encoder)
    bounds = _sample_file_bounds(tokenized, tokens_per_file)
    id_counts, file_tokens = _count_tokens(tokenized, encoder, bounds)
    lengths = code_lengths(id_counts, max_code_bits)
    file_offsets = lengths_to_offsets(file_tokens)
    id_type = encoder.id_type

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = CanonicalHuffmanCode(lengths, block_tokens)
        for chunk in split_batches(batches, "ids", MB // 2):
            data, n_bytes, checkpoints, n_blocks = codec.encode(
                *unpack_binary(chunk["ids"], id_type)
            )
            file_ids = _assign_files(chunk["doc_id"], bounds)
            yield pa.record_batch(
                {
                    "file": file_ids,
                    "doc_id": chunk["doc_id"],
                    "start": file_offsets[file_ids],
                    "n_tokens": chunk["n_tokens"],
                    "checkpoints": to_list_array(pa.array(checkpoints), n_blocks),
                    "bits": pack_binary(data, n_bytes),
                }
            )

    file_window = Window.partitionBy("file").orderBy("doc_id", "bits", "n_tokens")
    running_total = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_docs = (
        tokenized.mapInArrow(
            compress, f"file int, doc_id long, start long, {_ENCODED_FIELDS}"
        )
        .repartitionById(len(file_tokens), "file")
        .withColumn("start", F.col("start") + running_total - F.col("n_tokens"))
        .drop("file")
    )
    sorted_docs.write.options(**_FILE_OPTIONS).parquet(f"{folder}/documents")
    metadata = {"block_tokens": block_tokens, "code_lengths": lengths.tolist()}
    HadoopFileSystem(docs.sparkSession).write_text(
        f"{folder}/code.json", json.dumps(metadata)
    )


def read_tokens(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read a corpus as ``doc_id, start, ids``, decoding only documents that match ``predicate``."""
    metadata = json.loads(HadoopFileSystem(spark).read_text(f"{folder}/code.json"))
    lengths = np.array(metadata["code_lengths"], np.uint8)
    block_tokens = metadata["block_tokens"]

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = CanonicalHuffmanCode(lengths, block_tokens)
        for chunk in split_batches(batches, "bits", MB):
            n_tokens = chunk["n_tokens"].to_numpy()
            checkpoints = chunk["checkpoints"].flatten().to_numpy()
            ids = codec.decode(
                *unpack_binary(chunk["bits"], np.uint8), checkpoints, n_tokens
            )
            packed = pack_binary(ids.astype(ID_TYPE, copy=False), n_tokens)
            yield chunk.select(["doc_id", "start"]).append_column("ids", packed)

    reader = spark.read.schema(f"doc_id long, start long, {_ENCODED_FIELDS}")
    compressed = reader.parquet(f"{folder}/documents").filter(predicate)
    return compressed.mapInArrow(decompress, "doc_id long, start long, ids binary")
