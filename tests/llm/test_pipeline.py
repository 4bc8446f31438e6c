"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

from pyspark import TaskContext

import corpus_pipeline
from segmentry.llm.staging import materialize
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
    get_reference_token_ids,
    words,
)


def test_stages_transform_rows_and_preserve_schema_until_packing(spark):
    clean_rows = [tuple(row.values())[:4] for row in load_sample_documents()[:120]]
    longest = max(clean_rows, key=lambda row: len(row[1]))
    duplicate_rows = [
        (900, *longest[1:]),
        (901, f"{longest[1]} and more", *longest[2:]),
        longest,
    ]
    invalid_rows = [
        (902 + n, text, "en", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:3], "1 2"])
    ]
    docs_df = create_documents_df(spark, [*clean_rows, *duplicate_rows, *invalid_rows])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(
                stage(spark, results[-1] if results else docs_df, SAMPLE_DATA_DIR)
            )
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    identified, deduplicated, mixed, segments = (result.collect() for result in results)

    assert Counter(row[:4] for row in identified) == Counter(
        [*clean_rows, *duplicate_rows]
    )
    id_counts = Counter(row.doc_id for row in deduplicated)
    assert (
        len(id_counts) > 110
        and set(id_counts.values()) == {1}
        and not {900, 901} & set(id_counts)
    )
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) in (2, 3)
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (deduplicated, mixed)
    )
    assert abs(words_after - words_before) < 0.1 * words_before
    n_tokens = sum(
        map(
            len,
            get_reference_token_ids("byte_bpe_50k.json", [row.text for row in mixed]),
        )
    )
    assert sum(row.length for row in segments) == n_tokens


def test_empty_corpus_returns_no_segments(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_task_retries_do_not_change_packed_output(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    docs_df = materialize(
        create_documents_df(
            spark, [tuple(row.values())[:4] for row in load_sample_documents()[:40]]
        )
    )
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    first, second = (
        materialize(corpus_pipeline.pack(spark, df, SAMPLE_DATA_DIR))
        for df in (docs_df, flaky_df)
    )
    assert sorted(first.collect()) == sorted(second.collect())
