"""Tests for language identification accuracy on held-out texts in related synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from segmentry.llm import jobs, language
from tests.llm.corpus import SAMPLE_DATA_DIR, create_documents_df, load_sample_documents

# Related languages share all but a few of their syllables.
SYLLABLES = {
    "es": "la de os que ar ción ña".split(),
    "pt": "la de os que ar ção nh".split(),
    "it": "la de os que ar zio gli".split(),
    "de": "en ge ver der st sch ung".split(),
    "nl": "en ge ver der st ijk aa".split(),
    "mine": "ко ли на ст ов".split(),
}


def generate_language_text(lang: str, n_words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


TRAINING_ROWS = [
    (n, generate_language_text(lang, 40, n), lang)
    for lang in SYLLABLES
    for n in range(40)
]
TRAINING_ROWS += [
    (0, None, "blank"),
    (1, "123", "blank"),
    (2, "no label", None),
    *[TRAINING_ROWS[0]] * 200,
]


@pytest.fixture(scope="module")
def identifier(spark):
    return language.train_identifier(
        create_documents_df(spark, TRAINING_ROWS), max_examples=30
    )


def test_each_level_uses_one_vs_one_classifiers(identifier):
    levels = [identifier.families, *identifier.languages]
    assert [(level.names, len(level.machines)) for level in levels] == [
        (["germanic", "romance", "mine"], 3),
        (["de", "nl"], 1),
        (["es", "it", "pt"], 3),
        (["mine"], 0),
    ]


def test_identifies_language_of_held_out_texts(spark, identifier):
    rows = [
        (n, generate_language_text(lang, 15, 100 + n).upper(), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    result = identifier.identify(create_documents_df(spark, rows)).toPandas()
    assert (result.lang_pred == result.lang).mean() >= 0.98
    assert result.score.between(0, 1).all() and result.score.median() > 0.9


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, identifier
):
    long_text = f"{generate_language_text('de', 2000, 0)} {generate_language_text('it', 30_000, 0)}"
    rows = [(None, long_text), (1, None), (2, ""), (3, "12 -- 🙂"), (3, "12 -- 🙂")]
    result = (
        identifier.identify(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    predictions = [(row.lang_pred, row.score > 0) for row in result]
    assert predictions == [("it", True), *[("und", False)] * 4]


def test_filter_by_language_returns_matching_rows_unchanged(spark, identifier):
    docs = create_documents_df(
        spark,
        [
            *enumerate(
                [
                    generate_language_text("nl", 30, 0),
                    generate_language_text("pt", 30, 0),
                    None,
                    "λόγος",
                ]
            )
        ],
    )
    dutch_docs = language.filter_by_language(docs, identifier, ["nl"])
    assert dutch_docs.collect() == docs.where("doc_id = 0").collect()
    assert {
        row.doc_id for row in language.filter_by_language(docs, identifier).collect()
    } == {0, 1}


def test_training_does_not_depend_on_order_or_partitions(spark, identifier):
    retrained = language.train_identifier(
        create_documents_df(spark, TRAINING_ROWS[::-1], 5), max_examples=30
    )
    assert np.array_equal(retrained.families.machines, identifier.families.machines)


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0.0)), (TRAINING_ROWS[:1], ("es", 1.0))]
)
def test_training_handles_empty_or_single_document_input(spark, rows, verdict):
    model = language.train_identifier(create_documents_df(spark, rows))
    result = model.identify(create_documents_df(spark, [(1, "word")])).first()
    assert (result.lang_pred, result.score) == verdict
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_document_languages_job_is_accurate_on_held_out_split(spark):
    result = sorted(jobs.document_languages(spark, SAMPLE_DATA_DIR).collect())
    documents = load_sample_documents()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(result, documents)
        if row.held_out
    ]
    assert len(result) == len(documents) and np.mean(is_correct) >= 0.98
