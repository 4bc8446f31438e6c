"""Column lists and schemas. Schemas are ``{name: Spark SQL type}`` mappings in field order.

An *unload* is the set of rows that one market delivered for one profile window; it is identified
by ``country_code`` and ``profile_end``. A *kind* is one of the two segmentations: by the genres
that a customer watches, or by their viewing habits.
"""

from collections.abc import Mapping

UNLOAD_KEYS = ["country_code", "profile_end"]

# Profile columns for minutes viewed by genre, in file order.
GENRES = """
    action adult adventure animation biography comedy crime documentary drama family fantasy
    game_show history horror music musical mystery news reality_tv romance sci_fi short sport
    talk_show thriller war western caper soap anthology world_creation african_american
    middle_east lgbt female_lead dystopia anime legal police psychological political satire
    disaster dark_humor spy superhero dark supernatural big_city based_on_lit outer_space
    based_on_true young_adults period_1900s period_before_1900
""".split()

# Minutes by time of week, content type, offer and device, in file order.
USAGE = """
    minutes_weekday_sleep minutes_weekday_morning minutes_weekday_afternoon minutes_weekday_night
    minutes_weekend minutes_tv minutes_movie minutes_svod minutes_tvod
    minutes_living_room minutes_mobile minutes_web
""".split()

# Audio languages for which profiles record minutes viewed, in file order.
LANGUAGES = "english french spanish german japanese hindi telugu tamil italian portuguese unknown"
AUDIO = [f"minutes_{language}_audio" for language in LANGUAGES.split()]

# All columns that hold a portion of ``minutes_viewed``.
SHARES = GENRES + USAGE + AUDIO

# Features of a habit centroid, in file order.
HABITS = """
    titles_viewed minutes_per_day days_active_rate minutes_weekday_morning
    minutes_weekday_afternoon minutes_weekday_night minutes_weekday_sleep minutes_weekend
    minutes_living_room minutes_mobile minutes_web minutes_tv minutes_movie minutes_svod
    minutes_tvod freq_ratings avg_ratings avg_awards
""".split()

FEATURES = {"genre": GENRES, "habit": HABITS}
KINDS = tuple(FEATURES)

UNLOAD_FIELDS = {"country_code": "string", "profile_end": "date"}

PROFILE_FIELDS = {
    "customer_id": "bigint",
    "encrypted_customer_id": "string",
    "minutes_viewed": "double",
    "titles_viewed": "int",
    **dict.fromkeys(USAGE, "double"),
    "avg_awards": "double",
    "avg_ratings": "double",
    "freq_ratings": "double",
    **dict.fromkeys(GENRES + AUDIO, "double"),
    "days_since_first_stream": "double",
    "distinct_streaming_days": "int",
    "minutes_per_day": "double",
}

TITLE_FIELDS = {
    "customer_id": "bigint",
    "content_type": "string",
    "tconst": "string",
    "gti": "string",
    "title": "string",
    "seconds_viewed": "double",
}

SCORE_FIELDS = {
    "customer_id": "bigint",
    "is_high_streamer": "int",
    "sid": "bigint",
    "distance": "double",
    "probability": "double",
}

LABEL_FILE_FIELDS = {
    "marketplace_id": "bigint",
    "country_code": "string",
    "customer_id": "bigint",
    "segment_genre_id": "bigint",
    "segment_habit_id": "bigint",
    "is_high_streamer": "int",
    "genre_prototypical_quartile": "int",
    "habit_prototypical_quartile": "int",
}

_CENTROID_KEY = {"cluster_id": "bigint", "country_code": "string", "line_no": "int"}

TABLES = {
    "viewer_profiles": PROFILE_FIELDS | UNLOAD_FIELDS,
    "title_streams": TITLE_FIELDS | UNLOAD_FIELDS,
    "label_archive": {"marketplace_id": "bigint"} | UNLOAD_FIELDS | LABEL_FILE_FIELDS,
    "unload_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "markets": {
        "marketplace_id": "bigint",
        "country_code": "string",
        "monthly_refresh_rate": "int",
        "yearly_cadence": "int",
        "min_customers": "int",
    },
    "genre_centroids": _CENTROID_KEY | dict.fromkeys(GENRES, "double"),
    "habit_centroids": _CENTROID_KEY | dict.fromkeys(HABITS, "double"),
    "segment_names": {
        "segment_genre_id": "bigint",
        "segment_easy_name": "string",
        "country_code": "string",
    },
    "title_plots": dict.fromkeys(
        ["gti", "title", "language_code", "summary"], "string"
    ),
    "text_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
        "content_type": "string",
        "source_language_code": "string",
        "payload": "string",
    },
    "concept_pitches": {"concept_id": "bigint", "summary": "string"},
    "encoder_pieces": {
        "piece_id": "bigint",
        "piece": "string",
        "score": "double",
        "weights": "array<float>",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a field mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())
