"""Tests for the word matrix: edge-case documents and the number of source scans."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmentry.operators import matrices, ranking
from segmentry.plans.text.jobs import document_word_matrix
from segmentry.workspace import persisted_on_disk
from tests import plans

# Synthetic data: null and blank texts, duplicate and null IDs, and words that look like lengths.
EDGE_CASE_DOCUMENTS = [
    (1, "b a\tb\r\n3"),
    (1, "b a\tb\r\n3"),
    (2, None),
    (3, ""),
    (4, " \t\n"),
    (None, " 0  4 É  4 \x0b5 "),
    (5, "0"),
]


def write_documents(folder, documents: list[tuple]) -> str:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    rows = [dict(zip(schema.names, document)) for document in documents]
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "documents.parquet")
    return str(folder)


def split_words(text: str | None) -> list[str]:
    normalized = (text or "").translate(str.maketrans("\t\r\n", "   "))
    return list(filter(None, normalized.split(" ")))


@pytest.mark.parametrize(
    "documents", [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[2:5], []]
)
def test_matrix_cells_shape_and_vocabulary_match_reference(spark, tmp_path, documents):
    actual_df = document_word_matrix(
        spark, write_documents(tmp_path, documents), str(tmp_path / "output")
    )
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in documents]
    counts = Counter(word for _, words in tokenized_docs for word in words)
    vocabulary = sorted(counts, key=lambda word: (-counts[word], word))
    shape = len(tokenized_docs), max(
        (len(words) for _, words in tokenized_docs), default=None
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (doc_id, col_no, vocabulary.index(word), *shape)
        for doc_id, words in tokenized_docs
        for col_no, word in enumerate(words)
    )
    assert pq.read_table(tmp_path / "output" / "vocabulary").sort_by(
        "word_id"
    ).to_pylist() == [
        {"word": word, "n_occurrences": counts[word], "word_id": word_id}
        for word_id, word in enumerate(vocabulary)
    ]


def test_vocabulary_and_shape_share_one_cached_scan(spark, tmp_path):
    with plans.capture_plans(spark) as executed_plans:
        document_word_matrix(spark, write_documents(tmp_path, EDGE_CASE_DOCUMENTS))
    assert plans.find_table_scans(executed_plans, "documents.parquet")
    assert not plans.find_table_scans(
        plans.exclude_cached_scans(executed_plans), "documents.parquet"
    )


def test_word_counts_are_unpersisted_on_error(spark):
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    with pytest.raises(OSError), persisted_on_disk(
        matrices.count_words_and_lengths(texts_df, "text")
    ) as counts_df:
        assert counts_df.storageLevel.useDisk and not counts_df.storageLevel.useMemory
        raise OSError
    assert not counts_df.storageLevel.useDisk


def test_number_rows_reads_partition_row_counts_from_parquet_footers(spark):
    with plans.capture_plans(spark) as executed_plans:
        numbered_df = ranking.number_rows(spark.range(0, 50, 1, 12), "place")
    (scan,) = (
        node
        for node in plans.iter_nodes(executed_plans)
        if "Scan parquet" in node["nodeName"]
    )
    assert "PushedAggregation: [MIN(place), COUNT(*)]" in scan["simpleString"]
    assert dict(numbered_df.collect()) == {n: n for n in range(50)}
    assert numbered_df.sparkSession is spark
