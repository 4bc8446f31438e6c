"""Translate a text column with a user-supplied model or service."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.text import has_words
from segmentry.functions.vectors import batch_udf

# Maps (texts, source language or None if unknown, target language) to one translation per text.
Translator = Callable[[list[str], str | None, str], list[str]]
TranslatorLoader = Callable[[], Translator]


def translate_column(
    text_column: str,
    language_column: str,
    load_translator: TranslatorLoader,
    target_lang: str = "en",
    batch_size: int = 64,
) -> Column:
    """Translate ``text_column`` into ``target_lang``.

    Each task calls ``load_translator`` once. Texts that are blank or already in the target language
    pass through unchanged. The rest are deduplicated within each Arrow batch before translation.
    """

    @batch_udf("string")
    def translate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        translator = load_translator()
        for texts, languages in batches:
            rows = list(zip(languages.to_pylist(), texts.to_pylist()))
            translations = {}
            for source_lang in {lang for lang, _ in rows}:
                unique_texts = sorted(
                    {text for lang, text in rows if lang == source_lang and text}
                )
                for start in range(0, len(unique_texts), batch_size):
                    chunk = unique_texts[start : start + batch_size]
                    results = zip(
                        chunk, translator(chunk, source_lang, target_lang), strict=True
                    )
                    translations.update(
                        ((source_lang, text), translated)
                        for text, translated in results
                    )
            yield pa.array([translations.get(row) for row in rows], pa.string())

    needs_translation = has_words(text_column) & ~F.col(language_column).eqNullSafe(
        target_lang
    )
    return F.coalesce(
        translate(F.when(needs_translation, F.col(text_column)), language_column),
        text_column,
    )
