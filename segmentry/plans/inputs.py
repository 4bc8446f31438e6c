"""Shared job inputs: feature vectors, scores and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from segmentry.operators import features, reports, scoring
from segmentry.schema import KINDS, UNLOAD_KEYS
from segmentry.session import run_concurrently
from segmentry.sources.tables import Tables

LABEL_COLUMNS = [
    *UNLOAD_KEYS,
    "customer_id",
    "is_high_streamer",
    "segment_genre_id",
    "segment_habit_id",
]

# Segments are trained and evaluated on high streamers only, then applied to all customers.
HIGH_STREAMER_FILTER = "is_high_streamer = 1"


def profile_vectors(tables: Tables, carry: Sequence[str] = ()) -> DataFrame:
    """Return the genre and habit feature vectors of every complete profile."""
    profiles_df = tables["viewer_profiles"]
    return features.feature_vectors(
        profiles_df, features.scaling_stats(profiles_df), carry
    )


def load_vectors_and_centres(
    tables: Tables, kinds: Sequence[str] = KINDS, carry: Sequence[str] = ()
) -> tuple[DataFrame, scoring.StoredCentres]:
    """Load the :func:`profile_vectors` and the stored centroids to score them against."""
    vectors_df, centres = run_concurrently(
        tables.spark,
        [
            lambda: profile_vectors(tables, carry),
            lambda: scoring.collect_centres(tables.centroids(kinds)),
        ],
    )
    return vectors_df, centres


def scored_profiles(
    tables: Tables, kinds: Sequence[str] = KINDS, carry: Sequence[str] = (), **options
) -> DataFrame:
    """Score every complete profile; ``options`` are passed to ``ranked_centres``."""
    return scoring.score(
        *load_vectors_and_centres(tables, kinds, carry), kinds, **options
    )


def score_high_streamers(tables: Tables, n_nearest: int | None = None) -> DataFrame:
    """Compute each high streamer's distances to the stored centroids of their market."""
    vectors_df, centres = load_vectors_and_centres(tables)
    return scoring.score(
        vectors_df.filter(HIGH_STREAMER_FILTER), centres, links={}, n_nearest=n_nearest
    )


def compute_current_labels(tables: Tables, carry: Sequence[str] = ()) -> DataFrame:
    """Return each complete profile's current genre and habit segments, with their probabilities."""
    labels_df = scoring.label(scored_profiles(tables, carry=carry, n_nearest=1))
    return labels_df.drop(
        *(f"{kind}_{suffix}" for kind in KINDS for suffix in ("vector", "scores"))
    )


def compute_dashboard_labels(tables: Tables) -> DataFrame:
    """Return each complete profile's current genre segment and dashboard ``categories``."""
    labels_df = compute_current_labels(tables, reports.DASHBOARD_INPUTS)
    return labels_df.selectExpr(*UNLOAD_KEYS, "segment_genre_id", "categories")
