"""Near-duplicate detection with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Sketch every text in a single pass. Documents with identical shingle sets are merged immediately.
2. Assign the rest to one bucket per signature band. Each bucket yields a star graph of candidate
   edges, from every member to the smallest id, so the edge count is linear in the bucket size.
3. Verify each edge against the threshold using the full sets, then compute connected components.
4. A star can miss two members that are similar to each other but not to its centre. Members of
   buckets that still span multiple components are therefore checked exactly with prefix filtering:
   they are re-bucketed by their rarest shingles, and new stars are generated until every bucket is
   resolved. Documents that only share a common passage are pruned without being compared.

The components match those of the exact similarity graph unless a pair shares no band, which has
probability ``miss_rate`` at the threshold and far less above it. Words are split on ASCII
whitespace with A to Z lowercased, and shingles are identified by 64-bit hashes.

Edge cases: null, empty or blank text has no shingles and forms a singleton group. Text shorter than
a shingle yields one shingle. Very long texts are not truncated. Rows with a null id are excluded.
Rows that share an id form one document, represented by the text with the smallest hash. Other
columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import to_list_array
from segmentry.llm.batches import MB, lengths_to_offsets, split_batches
from segmentry.llm.components import connected_components
from segmentry.llm.minhash import OnePermutationHasher, choose_lsh_bands, shingle_sets
from segmentry.llm.staging import broadcast_ids_if_small, materialize
from segmentry.operators.balance import salted_join

_FIRST_CENTRES, _CENTRE_GROWTH = 16, 8


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``version`` per id. Each task deduplicates locally first."""
    row_number = F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY version)")
    return df.withColumn("version", row_number).filter("version = 1").drop("version")


def _compute_sketches(
    texts: DataFrame, n_words: int, n_bands: int, n_rows: int
) -> DataFrame:
    """Return ``doc_id, version, size``, a 128-bit shingle set ``fingerprint`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(n_bands, n_rows)
        for chunk in split_batches(batches, "text", MB, row_bytes=256):
            shingles, sizes = shingle_sets(chunk["text"], n_words)
            sets = (
                shingles[start:end]
                for start, end in pairwise(lengths_to_offsets(sizes))
            )
            buckets = pa.array(hasher.buckets(shingles, sizes)[sizes > 0].ravel())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "size": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets
                    ],
                    "buckets": to_list_array(buckets, n_bands * np.sign(sizes)),
                }
            )

    schema = (
        "doc_id long, version long, size long, fingerprint binary, buckets array<long>"
    )
    return materialize(texts.mapInArrow(sketch_batches, schema))


def _compute_shingle_sets(texts: DataFrame, ids: DataFrame, n_words: int) -> DataFrame:
    """Return ``doc_id, shingles`` for the documents with the given ids."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", MB):
            shingles, sizes = shingle_sets(chunk["text"], n_words)
            sets = to_list_array(pa.array(shingles.view(np.int64)), sizes)
            yield chunk.select(["doc_id", "version"]).append_column("shingles", sets)

    selected_texts = texts.join(broadcast_ids_if_small(ids), "doc_id", "semi")
    schema = "doc_id long, version long, shingles array<long>"
    return materialize(
        _deduplicate_by_id(selected_texts.mapInArrow(shingle_batches, schema))
    )


def _verify_candidate_edges(
    edges: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Materialize the distinct ``doc_id, centre`` edges whose Jaccard similarity meets ``threshold``."""
    edges = materialize(edges.select("doc_id", "centre").distinct())
    centres = sets.selectExpr("doc_id AS centre", "shingles AS others")
    pairs = salted_join(edges, centres, ["centre"]).join(sets.hint("merge"), "doc_id")
    overlap = "size(array_intersect(shingles, others))"
    size_sum = "(size(shingles) + size(others))"
    numerator, denominator = threshold.as_integer_ratio()
    similar_pairs = pairs.filter(
        f"{numerator + denominator}L * {overlap} >= {numerator}L * {size_sum}"
    )
    return materialize(similar_pairs.select("doc_id", "centre"))


def _join_on_bucket(
    left: DataFrame, right: DataFrame, bucket_sizes: DataFrame
) -> DataFrame:
    """Join on ``bucket``, salting skewed buckets based on ``n_rows`` in ``bucket_sizes``."""
    return salted_join(
        left, right, ["bucket"], key_rows=bucket_sizes.select("bucket", "n_rows")
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = components.withColumnRenamed("node", "doc_id").hint("merge")
    joined = members.join(component_lookup, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _prefix_filter_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket documents by their prefix shingles, returning ``bucket, doc_id, component, size, reach``.

    Shingles are ordered by document frequency, rarest first. Two sets share nothing before their
    first common shingle, so the suffix starting there bounds their overlap. ``reach`` is the size
    of the largest set that can still match the document given that bound.
    """
    numerator, denominator = threshold.as_integer_ratio()
    doc_cols = ["doc_id", "component", "size"]
    postings = sets.selectExpr(
        "doc_id", "component", "size(shingles) size", "explode(shingles) bucket"
    )
    doc_freqs = materialize(
        postings.groupBy("bucket")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    reach_expr = f"{numerator + denominator}L * (n_shared - place) div {numerator} - size AS reach"
    return materialize(
        _join_on_bucket(postings, doc_freqs, doc_freqs)
        .groupBy(*doc_cols)
        .agg(
            F.expr("sort_array(collect_list(struct(n_rows, bucket))).bucket AS shared")
        )
        .selectExpr(
            *doc_cols,
            "size(shared) AS n_shared",
            "posexplode(shared) AS (place, bucket)",
        )
        .selectExpr("bucket", *doc_cols, reach_expr)
        .filter(f"{denominator}L * reach >= {numerator}L * size")
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and bounds on the ``others``.

    If no other component has multiple members in the bucket, the bounds cover only the singletons.
    Otherwise they cover all members, which is looser but still correct.
    """
    bounds = "struct(min(min_size) {0} min_size, max(max_reach) {0} max_reach, max(best) {0} best)"
    singleton_bounds = bounds.format("FILTER (WHERE n = 1)")
    overall_bounds = bounds.format("")
    return materialize(
        members.groupBy("bucket", "component")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(size) AS min_size"),
            F.expr("max(reach) AS max_reach"),
            F.expr("max(struct(reach - size AS slack, doc_id)) AS best"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("max(struct(n, component, min_size, max_reach)) AS largest"),
            F.expr(
                f"IF(count_if(n > 1) > 1, {overall_bounds}, {singleton_bounds}) AS others"
            ),
        )
        .filter("n_rows > largest.n")
    )


def _find_unresolved_members(
    members: DataFrame, buckets: DataFrame, n_centres: int
) -> DataFrame:
    """Return members that could connect two components, flagging the next centres as ``is_centre``.

    Every such edge has an endpoint outside the bucket's largest component (``is_outsider``), so only
    those members become centres: all if there are few, otherwise a sample of about ``n_centres``
    plus the best candidate.
    """
    is_outsider = F.expr("component <> largest.component")
    can_match_others = F.expr("reach >= others.min_size AND size <= others.max_reach")
    can_match_largest = F.expr(
        "reach >= largest.min_size AND size <= largest.max_reach"
    )
    # Sampling by id hash picks the same centres across buckets, which limits the distinct edges.
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
        / 2**40
        * F.expr("n_rows - largest.n")
    )
    is_centre = is_outsider & (
        (sample_key < n_centres) | F.expr("doc_id = others.best.doc_id")
    )
    return materialize(
        _join_on_bucket(members, buckets, buckets)
        .filter(can_match_others | (is_outsider & can_match_largest))
        .select(
            *members.columns,
            is_outsider.alias("is_outsider"),
            is_centre.alias("is_centre"),
        )
    )


def _merge_remaining_components(
    components: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge ``components`` using all remaining similar pairs among the materialized ``sets``."""
    members = _prefix_filter_buckets(sets, threshold)
    n_centres = _FIRST_CENTRES
    while not (buckets := _find_multi_component_buckets(members)).isEmpty():
        unresolved = _find_unresolved_members(members, buckets, n_centres)
        centres = unresolved.filter("is_centre").select(
            "bucket", F.struct("*").alias("centre")
        )
        candidate_edges = (
            _join_on_bucket(unresolved, centres, buckets)
            .filter(
                "component <> centre.component AND (NOT is_centre OR doc_id > centre.doc_id)"
            )
            .filter("size <= centre.reach AND centre.size <= reach")
            .selectExpr("doc_id", "centre.doc_id AS centre")
        )
        if not (
            verified_edges := _verify_candidate_edges(candidate_edges, sets, threshold)
        ).isEmpty():
            components = connected_components(components.union(verified_edges))
        pending = unresolved.filter("NOT is_centre")
        if pending.filter("is_outsider").isEmpty():
            break
        members = materialize(
            _with_components(pending.drop("component"), components)[members.columns]
        )
        n_centres *= _CENTRE_GROWTH
    return components


def _find_components(
    unique_docs: DataFrame, texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Find connected components among documents with distinct sets, using their LSH ``buckets``."""
    members = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("min(doc_id) centre"), F.expr("count(*) n_rows")
    )
    bucket_stats = materialize(bucket_stats.filter("n_rows > 1"))
    members = materialize(_join_on_bucket(members, bucket_stats, bucket_stats))
    sets = _compute_shingle_sets(texts, members.select("doc_id").distinct(), n_words)
    verified_edges = _verify_candidate_edges(
        members.filter("doc_id <> centre"), sets, threshold
    )
    components = connected_components(verified_edges)

    # All pairs involving a bucket's centre have been checked. Only non-centre pairs remain.
    non_centres = members.filter("doc_id <> centre AND n_rows > 2").select(
        "bucket", "doc_id"
    )
    is_split = F.expr("min(component) <> max(component) AS is_split")
    buckets = _with_components(non_centres, components).groupBy("bucket").agg(is_split)
    split_buckets = materialize(buckets.filter("is_split"))
    if split_buckets.isEmpty():
        return components
    unresolved_ids = (
        _join_on_bucket(non_centres, split_buckets, bucket_stats)
        .select("doc_id")
        .distinct()
    )
    sets = materialize(
        _with_components(
            sets.join(unresolved_ids.hint("merge"), "doc_id", "semi"), components
        )
    )
    return _merge_remaining_components(components, sets, threshold)


def find_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id, n_shingles, component_id, kept`` per document.

    Documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    """
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )
    texts = texts.filter("doc_id IS NOT NULL")
    sketches = _deduplicate_by_id(
        _compute_sketches(texts, shingle_words, *choose_lsh_bands(threshold, miss_rate))
    )
    unique_docs = materialize(
        sketches.groupBy("fingerprint").agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(*) AS n_rows"),
            F.expr("any_value(buckets) AS buckets"),
        )
    )
    components = _find_components(unique_docs, texts, shingle_words, threshold_ratio)
    component_lookup = _with_components(unique_docs, components).select(
        "fingerprint", "component"
    )
    key_counts = unique_docs.select("fingerprint", "n_rows")
    return (
        salted_join(
            sketches.drop("buckets"),
            component_lookup,
            ["fingerprint"],
            key_rows=key_counts,
        )
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size > 0, component, doc_id) component_id",
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one unchanged row per :func:`find_duplicate_groups` group, and all rows with a null id."""
    dropped_ids = (
        find_duplicate_groups(docs, **kwargs).filter("NOT kept").select("doc_id")
    )
    repeated_ids = broadcast_ids_if_small(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    retained_rows = rows.join(broadcast_ids_if_small(dropped_ids), "doc_id", "anti")
    if repeated_ids.isEmpty():
        return retained_rows.select("row.*")
    deduplicated = _deduplicate_by_id(
        retained_rows.join(repeated_ids, "doc_id", "semi")
    ).select("row.*")
    return (
        retained_rows.join(repeated_ids, "doc_id", "anti")
        .select("row.*")
        .union(deduplicated)
    )
