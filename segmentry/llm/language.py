"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one classification. Each pair of classes has its own linear support vector
machine (SVM) over hashed byte n-grams of the full text, and the class with the most votes wins.
An SVM for two related languages thus learns only what distinguishes them, and the number of SVMs
grows with family size rather than quadratically with the total number of languages.

Edge cases: a text that is null or has no letters is labelled ``und`` with score 0 and excluded from
training. Unlabelled rows are also excluded, and training texts are deduplicated. Ties are broken by
probability, then by name order. A model with no training data always predicts ``und``. Existing
``lang_pred`` and ``score`` columns are overwritten, and all others pass through.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import batch_udf
from segmentry.llm.batches import pack_binary
from segmentry.llm.staging import literal_table, materialize
from segmentry.operators.bounded import collect_parameters, broadcast_if_small
from segmentry.operators.ranking import top_k

UNDETERMINED = "und"
MAX_CLASSIFIERS = 5000

# Closely related languages by ISO 639-1 code. Any other label forms its own family.
FAMILIES = {
    "germanic": "af da de en is nl no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "finnic": "et fi".split(),
    "turkic": "az kk tr uz".split(),
    "indo-aryan": "bn hi mr ne ur".split(),
    "malayic": "id ms".split(),
}

_HAS_LETTER = r"text RLIKE '\\p{L}'"
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_FEATURE_BITS = 13
_N_FEATURES = 2**_FEATURE_BITS
_NGRAM_BYTE_SIZES = (2, 3, 4)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = (3, 12)
_MATMUL_BATCH_ROWS = 128
_CHUNK_BYTES = 2**16


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to lowercase UTF-8, replacing non-letter ASCII bytes with spaces."""
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.binary())
    return [
        text.translate(_LETTERS_ONLY) for text in lowered.to_numpy(zero_copy_only=False)
    ]


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    shifts = np.array([32 - 8 * n for n in _NGRAM_BYTE_SIZES], np.uint32)[:, None]
    for row, text in zip(features, texts):
        windows = np.ndarray(len(text) + 1, "<u4", b" " + text + b"   ", strides=1)
        for start in range(0, len(windows), _CHUNK_BYTES):
            chunk = windows[start : start + _CHUNK_BYTES].copy()
            ngrams = chunk[chunk & 0xFFFF != int.from_bytes(b"  ")] << shifts | shifts
            buckets = ngrams * _GOLDEN_RATIO_32 >> (32 - _FEATURE_BITS)
            row += np.bincount(buckets.ravel(), minlength=_N_FEATURES).astype(
                np.float32
            )
    features /= np.maximum(features.sum(axis=1, keepdims=True), 1)
    return np.sqrt(features, out=features)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30, dtype=np.float64)))


def _extract_sparse_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    (row,) = _extract_features([text])
    return np.flatnonzero(row), row[row > 0]


def fit_svm(features: Sequence[tuple], labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM on sparse unit vectors by dual coordinate descent and return its weights.

    Class weights are balanced. There is no intercept, so a zero feature vector gives even odds.
    """
    bounds = (
        cost
        * len(labels)
        / 2
        / np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    )
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(50):
        prev_duals = duals.copy()
        for i in rng.permutation(len(labels)):
            indices, values = features[i]
            dual = min(
                max(duals[i] + 1 - labels[i] * (values @ weights[indices]), 0),
                bounds[i],
            )
            if dual != duals[i]:
                weights[indices] += np.float32((dual - duals[i]) * labels[i]) * values
                duals[i] = dual
        if np.abs(duals - prev_duals).max() < 0.02:
            break
    return weights


def _train_calibrated_svm(
    texts: list[bytes], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Train an SVM whose margins are log odds, holding out every fifth text for Platt scaling.

    The data is augmented with short excerpts of each text, since short texts are the hardest.
    """
    rng, examples = np.random.default_rng(0), []
    for text in texts:
        words = text.split()
        starts = rng.integers(np.maximum(1, len(words) - np.array(_EXCERPT_WORDS) + 1))
        examples += [
            text,
            *(b" ".join(words[i : i + n]) for i, n in zip(starts, _EXCERPT_WORDS)),
        ]
    rank_in_class = np.where(labels > 0, np.cumsum(labels > 0), np.cumsum(labels < 0))
    held_out = np.repeat(rank_in_class % 5 == 0, 1 + len(_EXCERPT_WORDS))
    features = list(map(_extract_sparse_features, examples))
    labels = np.repeat(labels, 1 + len(_EXCERPT_WORDS))
    weights = fit_svm(
        [features[i] for i in np.flatnonzero(~held_out)], labels[~held_out], cost
    )
    margins = labels * [values @ weights[indices] for indices, values in features]
    margins = margins[held_out] if held_out.any() else margins
    smoothing = 1 / (len(margins) + 2)
    slopes = np.geomspace(0.5, 50, 60)
    probs = _sigmoid(np.outer(slopes, margins))
    log_likelihoods = (
        (1 - smoothing) * np.log(probs) + smoothing * np.log1p(-probs)
    ).sum(axis=1)
    return weights * np.float32(slopes[np.argmax(log_likelihoods)])


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class names and one weight row per class pair. Positive margins favour the first class."""

    names: list[str]
    machines: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and its probability from pairwise coupling."""
        first, second = np.triu_indices(len(self.names), 1)
        pair_probs = np.full((len(features), len(self.names), len(self.names)), 0.5)
        pair_probs[:, first, second] = _sigmoid(features @ self.machines.T)
        pair_probs[:, second, first] = 1 - pair_probs[:, first, second]
        class_probs = 1 / (1 / pair_probs - 1).sum(axis=2)
        class_probs /= class_probs.sum(axis=1, keepdims=True)
        class_ids = np.argmax((pair_probs > 0.5).sum(axis=2) + class_probs / 2, axis=1)
        return class_ids, class_probs[np.arange(len(features)), class_ids]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features = _extract_features(_normalize_texts(texts))
        family_ids, scores = self.families.play(features)
        names = np.empty(len(features), object)
        for family_id in np.unique(family_ids):
            in_family = family_ids == family_id
            classifier = self.languages[family_id]
            class_ids, probs = classifier.play(features[in_family])
            names[in_family] = np.array(classifier.names, object)[class_ids]
            scores[in_family] *= probs
        return names, scores

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score`` using only ``text``, with no shuffle."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            [(clf.names, clf.machines) for clf in (self.families, *self.languages)]
        )

        @batch_udf("struct<name: string, score: double>")
        def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            families, *languages = (
                OneVsOneClassifier(*params) for params in broadcast_model.value
            )
            model = LanguageIdentifier(families, languages)
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            valid_idx = pc.indices_nonzero(has_letter).to_numpy() if languages else []
            for start in range(0, len(valid_idx), _MATMUL_BATCH_ROWS):
                batch_idx = valid_idx[start : start + _MATMUL_BATCH_ROWS]
                names[batch_idx], scores[batch_idx] = model._predict(
                    texts.take(batch_idx)
                )
            fields = [pa.array(names, pa.string()), scores]
            return pa.StructArray.from_arrays(fields, ["name", "score"])

        prediction = F.col("score")
        scored = docs.withColumn("score", predict("text", F.expr(_HAS_LETTER)))
        return scored.withColumns(
            {"lang_pred": prediction["name"], "score": prediction["score"]}
        )


def _sample_per_language(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample slightly over ``max_examples`` distinct texts per language, as ``lang, draw, text``.

    Filtering on a hash threshold within each partition avoids shuffling a language to one task.
    """
    labelled = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    hashed = labelled.select("lang", F.xxhash64("lang", "text").alias("draw"), "text")
    fraction = (1.25 * max_examples / F.approx_count_distinct("draw")).alias("share")
    joined = hashed.join(
        broadcast_if_small(hashed.groupBy("lang").agg(fraction)), "lang"
    )
    return materialize(
        joined.filter(F.col("draw") / 2.0**64 + 0.5 < F.col("share")).distinct()
    )


def train_identifier(
    docs: DataFrame,
    max_examples: int = 600,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, using one task per SVM.

    Each SVM sees at most ``max_examples`` full texts per class. They are sampled by hash, so the
    model is independent of the row order and partitioning of ``docs``.
    """
    sample = _sample_per_language(docs, max_examples)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family = defaultdict(list)
    for (code,) in sorted(
        collect_parameters(sample.select("lang").distinct(), "languages")
    ):
        langs_by_family[family_by_lang.get(code, code)].append(code)
    # Each level maps its class names to the languages they cover.
    levels = [
        langs_by_family,
        *({code: [code] for code in codes} for codes in langs_by_family.values()),
    ]
    class_pairs = [pair for level in levels for pair in combinations(level.values(), 2)]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} machines are too many: group the labels into families"
        )
    assignments = [
        {"lang": code, "machine": svm_id, "sign": label}
        for svm_id, pair in enumerate(class_pairs)
        for label, codes in zip((1, -1), pair)
        for code in codes
    ]

    def train(key: tuple, examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw")
        texts = _normalize_texts(examples["text"].combine_chunks())
        weights = _train_calibrated_svm(texts, examples["sign"].to_numpy(), cost)
        return pa.table({"machine": [key[0].as_py()], "weights": pack_binary(weights)})

    assignments_df = literal_table(
        docs.sparkSession, assignments, "lang string, machine long, sign int"
    )
    labelled = sample.join(F.broadcast(assignments_df), "lang")
    examples = top_k(labelled, ["machine", "sign"], "draw", max_examples)
    trained = (
        examples.withColumn("machine", F.col("machine").cast("int"))
        .repartitionById(max(1, len(class_pairs)), "machine")
        .groupBy("machine")
        .applyInArrow(train, "machine long, weights binary")
    )
    weights = b"".join(row.weights for row in sorted(trained.collect()))
    pair_counts = [len(level) * (len(level) - 1) // 2 for level in levels]
    weight_matrix = np.frombuffer(weights, np.float32).reshape(-1, _N_FEATURES)
    level_weights = np.split(weight_matrix, np.cumsum(pair_counts))
    family_clf, *lang_clfs = (
        OneVsOneClassifier(list(level), w) for level, w in zip(levels, level_weights)
    )
    return LanguageIdentifier(family_clf, lang_clfs)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    By default, any language other than ``und`` matches. Rows are returned unchanged.
    """
    predictions = identifier.identify(docs.select("text", F.struct("*").alias("row")))
    lang_pred = F.col("lang_pred")
    is_match = (
        lang_pred != UNDETERMINED if languages is None else lang_pred.isin(*languages)
    )
    return predictions.filter(is_match & (F.col("score") >= min_score)).select("row.*")
