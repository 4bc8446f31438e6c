"""Jobs on plots, concept pitches, encoder requests and other text or vector columns.

Jobs that classify or cluster open-ended answers translate them first if given a ``load_translator``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.numeric import is_finite
from segmentry.functions.text import words
from segmentry.operators import concepts, encoders, matrices, neighbours, onnx_models
from segmentry.operators.balance import spread
from segmentry.operators.bounded import broadcast_if_small, materialize_summary
from segmentry.operators.concepts import build_corpus, similarity
from segmentry.operators.requests import RECORD_KEYS, deduplicate_requests, read_records
from segmentry.operators.translation import TranslatorLoader, translate_column
from segmentry.operators.wordpieces import PieceEncoder
from segmentry.session import run_concurrently
from segmentry.sources.tables import Tables
from segmentry.workspace import (
    persisted_on_disk,
    materialize,
    resolve_output_folder,
    write_table,
)

_LANGUAGE_COLUMN = "source_language_code"


def _load_plots(tables: Tables) -> DataFrame:
    return spread(tables["title_plots"].select("gti", "summary"), "gti")


def _load_request_records(tables: Tables, keep: Sequence[str] = ()) -> DataFrame:
    return read_records(deduplicate_requests(tables["text_requests"], keep), keep)


def _load_answers(
    tables: Tables, load_translator: TranslatorLoader | None = None
) -> DataFrame:
    """Load the records of valid requests, optionally translating each ``summary`` into English."""
    if load_translator is None:
        return _load_request_records(tables).filter("record_no IS NOT NULL")
    records = _load_request_records(tables, [_LANGUAGE_COLUMN]).filter(
        "record_no IS NOT NULL"
    )
    source_df = records.withColumnRenamed("summary", "source_summary")
    return source_df.withColumn(
        "summary", translate_column("source_summary", _LANGUAGE_COLUMN, load_translator)
    )


def _load_encoder(tables: Tables) -> PieceEncoder:
    return PieceEncoder(tables["encoder_pieces"])


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate encoder requests and parse their single-column CSV into one summary per record."""
    return _load_request_records(Tables(spark, data_dir))


def request_translation(
    spark: SparkSession, data_dir: str, load_translator: TranslatorLoader
) -> DataFrame:
    """Translate the records of valid requests into English with a user-supplied translator."""
    answers = _load_answers(Tables(spark, data_dir), load_translator)
    return answers.select(*RECORD_KEYS, _LANGUAGE_COLUMN, "source_summary", "summary")


def request_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the encoder service as a batch job, returning a sentence embedding per valid record.

    All responses are written as JSON, partitioned by status: embeddings under ``ok``, and
    rejected requests under their rejection reason.
    """
    tables = Tables(spark, data_dir)
    output_cols = [*RECORD_KEYS, "n_tokens", "embedding"]
    responses = (
        _load_encoder(tables)
        .encode(_load_request_records(tables))
        .selectExpr(*output_cols, "status")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/request_answers"
    return (
        write_table(responses, path, ["status"], "json")
        .filter("status = 'ok'")
        .drop("status")
    )


def plot_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize plots into the encoder's word pieces and return a sparse matrix with its shape."""
    tables = Tables(spark, data_dir)
    return matrices.build_token_matrix(
        tables["title_plots"], "gti", _load_encoder(tables).tokens("summary")
    )


def plot_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed every plot in the catalog and write the vector table for similarity search."""
    tables = Tables(spark, data_dir)
    vectors = _load_encoder(tables).encode(_load_plots(tables)).drop("summary")
    return write_table(
        vectors, f"{resolve_output_folder(spark, output_dir)}/plot_vectors"
    )


def pretrained_sentence_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Embed the full text of each plot with the pretrained sentence encoder in ``model_dir``."""
    encoder = encoders.make_pretrained_encoder(
        onnx_models.create_model_loader(spark, model_dir)
    )
    encoded_df = encoders.embed(
        _load_plots(Tables(spark, data_dir)), "summary", encoder
    )
    return encoded_df.selectExpr("gti", "cast(embedding AS array<float>) AS embedding")


def find_similar_titles(tables: Tables, k: int) -> DataFrame:
    """Return ``concept_id, rank, gti, cosine`` for the ``k`` plots nearest to each concept pitch."""
    encoder = _load_encoder(tables)
    pitches = materialize_summary(
        build_corpus(tables["concept_pitches"], "concept_id", encoder)
    )
    matches = neighbours.exact_knn_join(
        pitches, build_corpus(_load_plots(tables), "gti", encoder), k
    )
    return matches.withColumnsRenamed({"id": "concept_id", "neighbour_id": "gti"})


def concept_plot_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the catalog titles whose plots are most similar to each concept pitch."""
    tables = Tables(spark, data_dir)
    matched_titles = tables["title_plots"].join(
        broadcast_if_small(find_similar_titles(tables, k)), "gti"
    )
    return matched_titles.select(
        "concept_id", "rank", "gti", "title", similarity("cosine")
    )


def approx_similar_plots(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = 0.5
) -> DataFrame:
    """Find each plot's approximate nearest neighbours; ``reach`` below 1 trades recall for speed."""
    tables = Tables(spark, data_dir)
    plots = materialize(build_corpus(_load_plots(tables), "gti", _load_encoder(tables)))
    neighbours_df = neighbours.approximate_knn_self_join(plots, k, reach)
    renamed_df = neighbours_df.withColumnsRenamed(
        {"id": "gti", "neighbour_id": "neighbour_gti"}
    )
    return renamed_df.select("gti", "rank", "neighbour_gti", similarity("cosine"))


def vector_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, dimensions: int = 64
) -> DataFrame:
    """Find the exact nearest neighbours of each precomputed embedding.

    Only finite, non-zero vectors of length ``dimensions`` are included.
    """
    is_valid = f"""size(vector) = {dimensions:d} AND exists(vector, value -> value <> 0)
                    AND forall(vector, value -> {is_finite('value')})"""
    vectors = Tables(spark, data_dir)["embeddings"].selectExpr(
        "vec_id AS id", "cast(embedding AS array<double>) AS vector"
    )
    neighbours_df = neighbours.exact_knn_self_join(vectors.filter(is_valid), k)
    return neighbours_df.select(
        F.col("id").alias("vec_id"), "rank", "neighbour_id", similarity("cosine")
    )


def answer_concept_sorting(
    spark: SparkSession, data_dir: str, load_translator: TranslatorLoader | None = None
) -> DataFrame:
    """Assign each open-ended answer to the most semantically similar known concept."""
    tables = Tables(spark, data_dir)
    encoder = _load_encoder(tables)
    pitches = materialize_summary(
        build_corpus(tables["concept_pitches"], "concept_id", encoder)
    )
    answers = concepts.with_concepts(
        _load_answers(tables, load_translator), pitches, encoder
    )
    return answers.selectExpr(*RECORD_KEYS, "concept_id", "similarity")


def _load_answers_with_themes(
    tables: Tables,
    k: int,
    keep: Sequence[str],
    load_translator: TranslatorLoader | None,
) -> DataFrame:
    answers = _load_encoder(tables).encode(_load_answers(tables, load_translator))
    vectors = materialize(answers.selectExpr(*keep, "embedding AS vector"))
    return concepts.with_themes(vectors, k).drop("vector")


def open_ended_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 12,
    load_translator: TranslatorLoader | None = None,
) -> DataFrame:
    """Cluster open-ended answers into ``k`` themes."""
    return _load_answers_with_themes(
        Tables(spark, data_dir), k, RECORD_KEYS, load_translator
    )


def open_ended_theme_examples(
    spark: SparkSession,
    data_dir: str,
    k: int = 12,
    n_examples: int = 5,
    load_translator: TranslatorLoader | None = None,
) -> DataFrame:
    """Return the size and most central answers of each of the ``k`` themes, to help name them."""
    answers = _load_answers_with_themes(
        Tables(spark, data_dir), k, ["summary"], load_translator
    )
    return concepts.get_theme_examples(answers, n_examples)


def document_word_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a vocabulary from the documents, and return them as a matrix of word IDs."""
    documents = spread(Tables(spark, data_dir)["documents"], "doc_id")
    path = f"{resolve_output_folder(spark, output_dir)}/vocabulary"
    # Persist the counts: the matrix shape, the vocabulary sort and its sampling pass all read them.
    with persisted_on_disk(
        matrices.count_words_and_lengths(documents, "text")
    ) as counts:
        vocabulary, shape = run_concurrently(
            spark,
            [
                lambda: write_table(
                    matrices.build_vocabulary(documents, "text", counts), path
                ),
                lambda: matrices.get_dense_shape(documents, words("text"), counts),
            ],
        )
    return matrices.build_word_id_entries(
        documents, "doc_id", "text", vocabulary
    ).withColumns(shape)


def document_embeddings(
    spark: SparkSession,
    data_dir: str,
    encoder: encoders.Encoder = encoders.hashed_words,
) -> DataFrame:
    """Embed documents with ``encoder``; the default encoder is fitted on the input texts."""
    documents = spread(Tables(spark, data_dir)["documents"], "doc_id")
    return encoders.embed(documents, "text", encoder).select(
        "doc_id", "has_text", "embedding"
    )
