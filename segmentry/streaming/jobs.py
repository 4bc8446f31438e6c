"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, in micro-batches of ``max_bytes``,
then stops and returns its output table. Pass the same ``output_dir`` to resume from the checkpoint.
Results do not depend on row order, batch boundaries or restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.dates import MICROS_PER_DAY, utc_date
from segmentry.operators import features, history, scoring, segments, titles
from segmentry.operators.balance import salted_join
from segmentry.operators.bounded import broadcast_if_small, materialize_summary
from segmentry.operators.concepts import build_corpus, with_concepts
from segmentry.operators.markets import collect_windows
from segmentry.operators.requests import deduplicate_requests, read_records
from segmentry.operators.wordpieces import PieceEncoder
from segmentry.schema import UNLOAD_KEYS, UNLOAD_FIELDS
from segmentry.sources import deliveries
from segmentry.sources.buckets import Buckets
from segmentry.sources.partitioned import PartitionedTable
from segmentry.sources.tables import Tables
from segmentry.streaming.state import (
    CustomerDeduplicator,
    KeyedLog,
    process_available_batches,
    merge_stream,
)
from segmentry.workspace import resolve_output_folder

BATCH_BYTES = 128 * 1024**3

_ANSWER_FIELDS = {
    "request_id": "bigint",
    "record_no": "int",
    "received_at": "timestamp_ltz",
    "status": "string",
    "embedding": "array<double>",
    "received_week": "date",
}
_CLASSIFIED_RECORD_FIELDS = {
    "request_id": "bigint",
    "day": "date",
    "concept_id": "bigint",
    "is_late": "boolean",
    "received_week": "date",
}
_CURRENT_LABEL_FIELDS = {
    "country_code": "string",
    "customer_id": "bigint",
    "as_of": "date",
    "segment_genre_id": "bigint",
    "segment_habit_id": "bigint",
    "is_high_streamer": "int",
    "first_seen": "date",
}


def _sum_by_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column) for column in rows.columns if column not in keys
    )
    return rows.groupBy(*keys).agg(*sum_exprs)


def _process_new_requests(
    batch: DataFrame,
    batch_id: int,
    log: KeyedLog,
    answer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``answer`` to requests that no earlier batch logged, then log and return the results.

    Duplicates are exact copies, including ``received_at``, so only that week's partition is checked.
    """
    batch_with_week = batch.selectExpr(
        "*", f"trunc({utc_date('received_at')}, 'week') AS received_week"
    )
    requests = deduplicate_requests(
        batch_with_week, ["sent_at", "received_at", "received_week"]
    )

    def build_new_responses(logged_rows: DataFrame) -> DataFrame:
        processed_ids = logged_rows.select("request_id").distinct()
        return answer(requests.join(processed_ids, "request_id", "left_anti"))

    return log.extend(
        batch_with_week.select("received_week", "request_id"),
        batch_id,
        build_new_responses,
    )


def streaming_unload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest profile lines incrementally, and summarise all accepted rows by market and end date."""
    folder = f"{resolve_output_folder(spark, output_dir)}/unload_ingest"
    lines = Tables(spark, data_dir).stream("unload_lines", max_bytes)
    process_available_batches(
        lines, partial(deliveries.PROFILE_LAYOUT.load, folder=folder), folder
    )
    unloads = deliveries.PROFILE_LAYOUT.accepted(spark, folder).groupBy(*UNLOAD_KEYS)
    return unloads.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("file_path").alias("n_files"),
        F.sum("minutes_viewed").alias("total_minutes"),
    )


def streaming_genre_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Assign a genre segment to each incoming profile, without waiting for the next refresh."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/genre_scoring"
    vectors = features.genre_vectors(tables.stream("viewer_profiles", max_bytes))
    centroids = scoring.collect_centres(tables.centroids(["genre"]))
    scored = scoring.score(vectors, centroids, ["genre"], n_nearest=1)
    labels = scoring.label(scored, ["genre"]).selectExpr(
        *UNLOAD_KEYS,
        "customer_id",
        "segment_genre_id",
        "genre_scores[0].distance AS distance",
        "genre_probability AS probability",
    )
    writer = labels.writeStream.trigger(availableNow=True).partitionBy(*UNLOAD_KEYS)
    query = writer.start(
        f"{folder}/table", "parquet", checkpointLocation=f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return (
        spark.read.schema(labels.schema)
        .parquet(f"{folder}/table")
        .select(*labels.columns)
    )


def streaming_segment_sizes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update exact segment sizes incrementally as label rows arrive."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/segment_sizes"
    buckets = Buckets.of_table(spark, folder, tables.path("label_archive"))
    keys = {**UNLOAD_FIELDS, "kind": "string", "segment_id": "bigint"}
    fields = {**keys, "n_rows": "bigint", "n_customers": "bigint", "size_pct": "double"}
    deduplicator = CustomerDeduplicator(spark, folder, buckets, keys, "bigint")

    def compute_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        memberships = segments.explode_memberships(batch).withColumn("amount", F.lit(1))
        return deduplicator.add(memberships, batch, batch_id).toDF(
            *keys, "n_rows", "n_customers"
        )

    return merge_stream(
        tables.stream("label_archive", max_bytes),
        compute_updates,
        lambda rows: segments.with_size_pct(_sum_by_keys(rows, list(keys))),
        PartitionedTable(spark, f"{folder}/table", fields, UNLOAD_KEYS),
        folder,
    )


def streaming_title_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update hours viewed and exact viewer counts per genre segment and title incrementally.

    Viewers are attributed to their segment as of the unload's end date, or to null if they had none.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/title_totals"
    buckets = Buckets.of_table(spark, folder, tables.path("title_streams"))
    keys = {**UNLOAD_FIELDS, "segment_genre_id": "bigint", "gti": "string"}
    fields = {**keys, "seconds_viewed": "double", "customers_viewed": "bigint"}
    deduplicator = CustomerDeduplicator(spark, folder, buckets, keys, "double")

    def compute_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        viewers = broadcast_if_small(batch.select(*history.CUSTOMER_KEYS).distinct())
        archive = tables["label_archive"].join(
            viewers, history.CUSTOMER_KEYS, "left_semi"
        )
        labels = history.segments_as_of(archive, collect_windows(batch, markets=[]))
        title_views = batch.filter("gti IS NOT NULL").withColumn(
            "amount", F.expr(titles.SECONDS_SQL)
        )
        labelled_views = salted_join(title_views, labels, titles.VIEWER_KEYS, "left")
        return (
            deduplicator.add(labelled_views, batch, batch_id)
            .toDF(*fields)
            .select("*", buckets.of("gti"))
        )

    totals = merge_stream(
        tables.stream("title_streams", max_bytes).select(
            *titles.VIEWER_KEYS, "gti", "seconds_viewed"
        ),
        compute_updates,
        partial(_sum_by_keys, keys=[*keys, "bucket"]),
        PartitionedTable(
            spark,
            f"{folder}/table",
            fields | {"bucket": "int"},
            [*UNLOAD_KEYS, "bucket"],
        ),
        folder,
    )
    hours_expr = f"seconds_viewed / {titles.SECONDS_PER_HOUR} AS hours_viewed"
    return totals.selectExpr(*keys, hours_expr, "customers_viewed")


def streaming_current_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep one current label per customer by upserting label rows that arrive in any order."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/current_labels"
    bucket = Buckets.of_table(spark, folder, tables.path("label_archive")).of(
        "customer_id"
    )
    layout = _CURRENT_LABEL_FIELDS | {"bucket": "int"}, ["country_code", "bucket"]
    labels = merge_stream(
        tables.stream("label_archive", max_bytes),
        lambda batch, _: history.standing_labels(batch).select("*", bucket),
        lambda rows: history.current_labels(rows).select("*", bucket),
        PartitionedTable(spark, f"{folder}/table", *layout),
        folder,
    )
    return labels.drop("bucket")


def streaming_request_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process each encoder request exactly once, producing embeddings or a rejection reason."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/request_stream"
    encoder = PieceEncoder(tables["encoder_pieces"])
    response_log = KeyedLog(spark, f"{folder}/table", _ANSWER_FIELDS, ["received_week"])

    def encode_requests(requests: DataFrame) -> DataFrame:
        return encoder.encode(read_records(requests, ["received_at", "received_week"]))

    process_batch = partial(
        _process_new_requests, log=response_log, answer=encode_requests
    )
    process_available_batches(
        tables.stream("text_requests", max_bytes), process_batch, folder
    )
    return response_log.read().drop("received_week")


def streaming_daily_concept_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count incoming text records by concept and by the UTC day on which they were sent.

    ``n_late`` counts the records that took more than a day to arrive.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/concept_counts"
    encoder = PieceEncoder(tables["encoder_pieces"])
    concepts = materialize_summary(
        build_corpus(tables["concept_pitches"], "concept_id", encoder)
    )
    record_log = KeyedLog(
        spark, f"{folder}/records", _CLASSIFIED_RECORD_FIELDS, ["received_week"]
    )
    keys = {"month": "date", "day": "date", "concept_id": "bigint"}
    fields = {**keys, "n_records": "bigint", "n_late": "bigint"}
    timing_columns = {
        "day": F.expr(utc_date("coalesce(sent_at, received_at)")),
        "is_late": F.expr(
            f"unix_micros(received_at) - unix_micros(sent_at) > {MICROS_PER_DAY}"
        ),
    }

    def classify_records(requests: DataFrame) -> DataFrame:
        records = read_records(
            requests.withColumns(timing_columns), [*timing_columns, "received_week"]
        )
        return with_concepts(records.filter("status = 'ok'"), concepts, encoder)

    def compute_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        return (
            _process_new_requests(batch, batch_id, record_log, classify_records)
            .filter("concept_id IS NOT NULL")
            .groupBy(F.trunc("day", "month").alias("month"), "day", "concept_id")
            .agg(F.count("*").alias("n_records"), F.count_if("is_late").alias("n_late"))
        )

    counts = merge_stream(
        tables.stream("text_requests", max_bytes),
        compute_updates,
        partial(_sum_by_keys, keys=list(keys)),
        PartitionedTable(spark, f"{folder}/table", fields, ["month"]),
        folder,
    )
    return counts.drop("month")
