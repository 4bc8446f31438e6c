"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm import (
    fluency,
    language,
    licences,
    mixing,
    packing,
    sharding,
    token_files,
)
from segmentry.llm.near_duplicates import find_duplicate_groups
from segmentry.llm.staging import use_small_batches
from segmentry.llm.text_search import TextIndex
from segmentry.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from segmentry.llm.vector_search import VectorIndex
from segmentry.operators.balance import spread
from segmentry.workspace import resolve_output_folder

END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with enough partitions to use all cores and small batches for Python."""
    use_small_batches(spark)
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def build_weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Build a corpus-sized mix, weighting the sources 5, 2, 1, 5, ... in name order."""
    return mixing.mix_sources(
        docs, lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources)))
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` with byte-level BPE and return chunks packed into 2048-token sequences."""
    encoder = Encoder(
        docs.sparkSession,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_ID,
    )
    return packing.pack_documents(docs, encoder)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the weighted mix samples per document, with its source's target."""
    sampled = build_weighted_mix(documents(spark, data_dir)).words_taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k BM25 matches, self included, for every hundredth document's full text."""
    docs = documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return TextIndex.build(docs).search(
        queries.selectExpr("doc_id AS query_id", "text"), k
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    return build_training_chunks(documents(spark, data_dir), tokenizer_dir).selectExpr(
        *["doc_id", "start", "length", "crc32(ids) AS ids_crc32"],
        *["doc_tokens", "sequence_id", "offset"],
    )


def slot_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Write the corpus as shards of roughly equal byte size and return a manifest of the records.

    ``slot`` is a record's position in its shard. A later run with the same ``output_dir`` updates
    the stored virtual slot map instead of rebuilding it, and leaves earlier shards untouched.
    """
    docs = documents(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    slot_map = sharding.update_slot_map(docs, f"{folder}/slot_maps", n_shards)
    return sharding.write_shards(
        docs, slot_map, f"{folder}/shards-{slot_map.version}"
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def huffman_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded word-level BPE ids, then decode and checksum each document."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    encoder = Encoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_ID
    )
    token_files.write_tokens(documents(spark, data_dir), encoder, folder)
    return token_files.read_tokens(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    identifier = language.train_identifier(docs.filter(~held_out))
    predictions = identifier.identify(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def graph_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Query the graph index for every hundredth embedding's nearest neighbours, self excluded."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = VectorIndex.build(vectors)
    return index.search(queries.selectExpr("vec_id AS query_id", "embedding"), k)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    held_out = _fold_id(7) == 2
    scores = fluency.score_texts(documents(spark, data_dir), ~held_out)
    return scores.withColumn("trains", held_out).withColumnRenamed("trains", "held_out")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates, and flag the document to keep in each group."""
    return find_duplicate_groups(documents(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence, if any, and the paragraph containing the notice."""
    return licences.train_scanner(spark).scan(documents(spark, data_dir))
