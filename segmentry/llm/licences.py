"""Licence notice detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on sparse word n-grams assigns each paragraph a licence family or
the class ``unknown``. Its temperature and probability threshold are calibrated on a held-out set.
A prediction is then *confirmed* if the paragraph also contains enough of the bigrams in one of that
family's templates. The model is embedded in the query plan as a literal, so paragraphs are scored
within their partitions and no text is shuffled.

A paragraph ends at a line break, unless a sentence continues in lower case, as in a wrapped comment.

Edge cases: null or empty text has no paragraphs and no licence. Very long texts are scored in full.
Rows with the same id (including null) are treated as one document and their notices are combined.
Ties go to the earlier notice. Other columns are ignored, and empty input produces empty output.
"""

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.licence_texts import (
    STOP_WORDS,
    RESERVED,
    TEMPLATES,
    UNKNOWN,
    generate_training_examples,
    split_words,
)
from segmentry.llm.staging import literal_table, materialize

_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?![ \t#*/]*\p{Ll}))"
_WORDS_EXPR = r"regexp_extract_all(lower(paragraph), '[\\p{L}\\p{N}]+', 0)"
_NGRAMS_EXPR = (
    "array_union(words, "
    "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word)))"
)
_TABLE_SLOTS = 1024
_TEMPERATURES = [0.3 * 1.15**step for step in range(17)]


def _is_content_word(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit()


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _prevent_inlining(column: Column) -> Column:
    """Wrap a column so the optimizer cannot inline it into downstream filters and expressions."""
    return F.explode(F.array(column))


def _add(total: Column, more: Column) -> Column:
    return total + more


def _softmax(temperature: Column) -> Column:
    """Compute the temperature-scaled softmax of the ``logits`` array from logit differences."""

    def probability(logit: Column) -> Column:
        odds = F.transform("logits", lambda other: F.exp((other - logit) / temperature))
        return 1 / F.aggregate(odds, F.lit(0.0), _add)

    return F.transform("logits", probability)


@dataclass(frozen=True)
class LicenceScanner:
    """A trained classifier with its templates. The first class is ``unknown``."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: Mapping[str, Sequence[str]]
    temperature: float = 1.0
    min_probability: float = 0.5

    def _template_pairs(self) -> dict[str, list[dict]]:
        return {
            family: [
                {
                    "text": text,
                    "pairs": sorted({" ".join(p) for p in pairwise(split_words(text))}),
                }
                for text in texts
            ]
            for family, texts in self.templates.items()
        }

    def _weights_of(self, ngram: Column) -> Column:
        """Look up an n-gram's weights, or null if it is out of vocabulary.

        Spark map lookups are linear scans, so the weights are hash-bucketed into small maps.
        """
        buckets = [{} for _ in range(_TABLE_SLOTS)]
        for term, weights in self.weights.items():
            buckets[zlib.crc32(term.encode()) % _TABLE_SLOTS][term] = weights
        lookup_table = _json_literal(buckets, "array<map<string, array<double>>>")
        return lookup_table[F.crc32(ngram) % _TABLE_SLOTS][ngram]

    def _logits(self, paragraphs: DataFrame) -> DataFrame:
        """Replace the ``paragraph`` column with its ``grams`` and ``logits``.

        Every vocabulary n-gram contains a content word. A paragraph without one would be scored on
        the intercepts alone, which predict ``unknown``, so it is dropped before building n-grams.
        """
        content_words = sorted(
            filter(_is_content_word, set(" ".join(self.weights).split()))
        )

        def add_weights(logits: Column, ngram: Column) -> Column:
            return F.coalesce(F.zip_with(logits, self._weights_of(ngram), _add), logits)

        return (
            paragraphs.withColumn("words", _prevent_inlining(F.expr(_WORDS_EXPR)))
            .filter(F.exists("words", lambda word: word.isin(content_words)))
            .withColumn("grams", _prevent_inlining(F.expr(_NGRAMS_EXPR)))
            .withColumn(
                "logits",
                _prevent_inlining(
                    F.aggregate("grams", F.lit(self.intercepts), add_weights)
                ),
            )
            .drop("paragraph", "words")
        )

    def _predictions(self, logits: DataFrame) -> DataFrame:
        best_index = F.array_position("chances", F.array_max("chances")).cast("int")
        family = F.element_at(F.lit(self.classes), best_index)
        return logits.withColumn(
            "chances", _softmax(F.lit(self.temperature))
        ).withColumns({"family": family, "probability": F.array_max("chances")})

    def _calibrated(
        self, held_out: DataFrame, false_positive_rate: float
    ) -> "LicenceScanner":
        """Return a copy calibrated on ``held_out``.

        The temperature minimizes log loss, and the threshold targets ``false_positive_rate``.
        """
        logits = materialize(self._logits(held_out))
        trials = logits.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        label_prob = _softmax(F.col("temperature"))[F.col("label")]
        losses = trials.groupBy("temperature").agg(
            F.sum(-F.log(label_prob + 1e-12)).alias("loss")
        )
        scaled_scanner = replace(
            self, temperature=losses.orderBy("loss").first().temperature
        )
        licence_prob = F.when(
            F.col("family") != UNKNOWN, F.col("probability")
        ).otherwise(0.0)
        negatives = scaled_scanner._predictions(logits.filter("label = 0"))
        threshold = negatives.agg(
            F.percentile(licence_prob, 1 - false_positive_rate)
        ).first()[0]
        return replace(
            scaled_scanner, min_probability=max(self.min_probability, threshold or 0.0)
        )

    def notices(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Return one row per paragraph that is classified into a licence family.

        The columns are ``doc_id``, the zero-based ``paragraph_no``, the ``family`` and its
        ``probability``, the family's closest ``template``, ``similarity`` (the fraction of that
        template's bigrams in the paragraph) and ``confirmed`` (whether it meets ``min_similarity``).
        """
        paragraphs = F.posexplode(F.split("text", _PARAGRAPH_END)).alias(
            "paragraph_no", "paragraph"
        )
        predictions = self._predictions(self._logits(docs.select("doc_id", paragraphs)))
        schema = "map<string, array<struct<text string, pairs array<string>>>>"
        closest = F.expr(
            "array_max(transform(templates, each -> struct("
            "try_divide(size(array_intersect(each.pairs, grams)), size(each.pairs)) AS similarity, "
            "each.text AS template)))"
        )
        is_confirmed = F.coalesce(
            F.col("closest.similarity") >= min_similarity, F.lit(False)
        )
        return (
            predictions.filter(F.col("family") != UNKNOWN)
            .filter(F.col("probability") > self.min_probability)
            .withColumn(
                "templates",
                _json_literal(self._template_pairs(), schema)[F.col("family")],
            )
            .withColumn("closest", closest)
            .select(
                *["doc_id", "paragraph_no", "family", "probability"],
                *[
                    "closest.template",
                    "closest.similarity",
                    is_confirmed.alias("confirmed"),
                ],
            )
        )

    def scan(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Return one row per document with its ``licence``: the best confirmed family or ``unknown``.

        Licence grants rank above reservations of rights, then by template similarity. The output
        also has the best notice's ``paragraph_no``, ``probability`` and ``similarity``, all confirmed
        ``families``, and the predicted but ``unconfirmed`` families, which are worth reviewing.
        """
        rank_key = f"struct(family <> '{RESERVED}', similarity, -paragraph_no, probability, family)"
        notice_struct = "struct(family, paragraph_no, probability, similarity)"
        notices = self.notices(docs, min_similarity)
        return (
            notices.unionByName(docs.select("doc_id"), allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                F.expr(
                    f"max_by({notice_struct}, {rank_key}) FILTER (WHERE confirmed) AS best"
                ),
                F.expr("collect_set(family) FILTER (WHERE confirmed) AS families"),
                F.expr("collect_set(family) AS predicted"),
            )
            .selectExpr(
                "doc_id",
                f"coalesce(best.family, '{UNKNOWN}') AS licence",
                *["best.paragraph_no", "best.probability", "best.similarity"],
                "array_sort(families) AS families",
                "array_sort(array_except(predicted, families)) AS unconfirmed",
            )
        )


def train_scanner(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    labelled: DataFrame | None = None,
    max_labelled: int = 50_000,
    max_ngrams: int = 5000,
    false_positive_rate: float = 0.005,
) -> LicenceScanner:
    """Train on variations of ``templates`` and on ``labelled`` rows of ``family, paragraph``.

    At most ``max_labelled`` distinct labelled rows are sampled by hash; a family without templates
    is treated as ``unknown``. One example in five is held out for calibration. The vocabulary is
    limited to the ``max_ngrams`` most frequent n-grams to bound the model size.
    """
    classes = [UNKNOWN, *templates]
    synthetic = [
        {"family": family, "paragraph": text}
        for family, text in generate_training_examples(templates, 40)
    ]
    examples = literal_table(spark, synthetic, "family string, paragraph string")
    examples = examples.withColumn(
        "held_out", F.hash(F.monotonically_increasing_id()) % 5 == 0
    )
    if labelled is not None:
        user_examples = labelled.select("family", "paragraph").dropna().distinct()
        user_examples = user_examples.orderBy(F.xxhash64("paragraph")).limit(
            max_labelled
        )
        examples = examples.union(
            user_examples.withColumn("held_out", F.hash("paragraph") % 5 == 0)
        )
    label = F.greatest(F.array_position(F.lit(classes), F.col("family")) - 1, F.lit(0))
    examples = materialize(
        examples.select(label.cast("int").alias("label"), "paragraph", "held_out")
    )

    training = examples.filter("NOT held_out").withColumn("words", F.expr(_WORDS_EXPR))
    training = training.withColumn("grams", F.expr(_NGRAMS_EXPR))
    ngram_counts = (
        training.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    )
    top_ngrams = (
        ngram_counts.filter("count > 2")
        .orderBy(F.desc("count"), "gram")
        .take(max_ngrams)
    )
    vocab = [
        row.gram for row in top_ngrams if any(map(_is_content_word, row.gram.split()))
    ]
    vectors = CountVectorizerModel.from_vocabulary(
        vocab, "grams", "features"
    ).transform(training)
    model = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40, tol=1e-4
    ).fit(vectors)
    weights = dict(zip(vocab, model.coefficientMatrix.toArray().T.tolist()))
    intercepts = model.interceptVector.toArray().tolist()
    scanner = LicenceScanner(classes, intercepts, weights, templates)
    return scanner._calibrated(
        examples.filter("held_out").drop("held_out"), false_positive_rate
    )
