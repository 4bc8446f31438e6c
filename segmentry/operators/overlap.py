"""Exact top-k audience overlap between titles, without shuffling each customer's title pairs.

A customer's distinct titles form a *basket*, whose size is bounded by the catalog. Titles are
partitioned into *tiles* of bounded audience size, and a basket is replicated once to each tile that
contains one of its titles. This spreads a shared account's pair counting over one task per tile.

The few *popular titles* (``hits``) would receive the most baskets, so they are not tiled. Pairs of
popular titles repeat often enough to be counted by partial aggregation, from a single copy of each
basket's popular titles. A popular title's remaining pairs are counted in full by the other title's
tile, which emits only the candidates for the popular title's top k.

Replicated data grows quadratically with basket size. Baskets therefore hold only integer title ids,
and tiles are processed in batches, each of which frees its disk space before the next. Ids ascend
by audience size and then by name, so an id both determines the audience size and breaks ties.

Viewing rows are grouped by title once, which deduplicates viewers and counts audiences. Each title
then joins to its id as a single row, so its name is not reshuffled for every viewer. Names are not
shuffled per pair either: each *block* of titles looks up every name it references only once.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import to_list_array
from segmentry.operators.balance import join_summary, salt_hot_groups
from segmentry.operators.bounded import collect_model, broadcast_if_small
from segmentry.operators.ranking import number_rows, top_k
from segmentry.operators.segments import window_sum_sql
from segmentry.operators.titles import VIEWER_KEYS, watched
from segmentry.schema import UNLOAD_KEYS, to_ddl
from segmentry.session import copy_session, bind_to_session
from segmentry.workspace import materialize

TILE_VIEWERS = 50_000
# Title ids that a batch of tiles shuffles per distinct viewing: about the size of an input row.
WAVE_COPIES = 8
# A title is popular if it is too large for a tile, or exceeds both this share of its unload's
# viewings and this viewer count. Fewer than 1 / POPULAR_TITLE_SHARE titles can exceed the share.
POPULAR_TITLE_SHARE = 1 / 2000
POPULAR_TITLE_VIEWERS = 100
# Approximate maximum number of pairs per block, which bounds the title names held by its task.
BLOCK_PAIRS = 2**18

_TITLE_KEYS = [*UNLOAD_KEYS, "gti"]
_TILING_COLUMNS = ["n_tiles", "last_tiled"]
_COUNT_FIELDS = {
    "country_code": "string",
    "profile_end": "date",
    "title": "bigint",
    "n_viewers": "bigint",
    "is_part": "boolean",
    "others": "array<bigint>",
    "other_viewers": "array<bigint>",
    "n_shared": "array<bigint>",
}
_JACCARD_SQL = "n_shared / (n_viewers + other_viewers - n_shared)"
_PAIRS_PER_BATCH = 2**18
_SETTINGS = {
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Numeric rows take many times their shuffle size in task memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Collect lists with sort-based aggregation, which can spill, so a task holds one at a time.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1",
}


def _best(
    title: np.ndarray,
    other: np.ndarray,
    n_shared: np.ndarray,
    n_viewers: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the indices of each title's top ``k`` pairs, best first, given ascending pairs."""

    def is_in_first_k(titles: np.ndarray) -> np.ndarray:
        return np.arange(len(titles)) - np.searchsorted(titles, titles) < k

    # A pair with a single shared viewer cannot outrank an earlier pair of the same title.
    candidates = np.flatnonzero((n_shared > 1) | is_in_first_k(title))
    title = title[candidates]
    other = other[candidates]
    n_shared = n_shared[candidates]
    jaccard = n_shared / (n_viewers[title] + n_viewers[other] - n_shared)
    return candidates[np.lexsort((-n_shared, -jaccard, title))[is_in_first_k(title)]]


def _count_tile_pairs(
    baskets: pa.Table, audience_lookup: tuple[np.ndarray, np.ndarray], k: int
) -> pa.Table:
    """Return one row of top ``k`` pairs per title in a tile, and per popular title paired with one.

    ``audience_lookup`` holds the first title id of each audience size, and the matching sizes.
    """
    tile, n_tiles, last_tiled = (
        baskets[name][0].as_py() for name in ["tile", *_TILING_COLUMNS]
    )
    basket_lists = baskets["basket"].combine_chunks()
    entries = basket_lists.flatten().dictionary_encode()
    title_ids, index_to_code = np.unique(
        entries.dictionary.cast(pa.int64()), return_inverse=True
    )
    codes = index_to_code.astype(np.int32)[entries.indices.to_numpy()]
    n_viewers = audience_lookup[1][
        np.searchsorted(audience_lookup[0], title_ids, "right") - 1
    ]

    is_popular = title_ids > last_tiled
    is_in_tile = (title_ids % n_tiles == tile) & ~is_popular
    positions = np.flatnonzero(is_in_tile[codes])
    positions = positions[np.argsort(codes[positions])]
    tile_codes = codes[positions].astype(np.int64)
    basket_sizes = pc.list_value_length(basket_lists).to_numpy().astype(np.int64)
    basket_indices = np.searchsorted(np.cumsum(basket_sizes), positions, "right")
    sizes = basket_sizes[basket_indices]
    starts = (np.cumsum(basket_sizes) - basket_sizes)[basket_indices]
    pair_offsets = (np.cumsum(sizes) - sizes)[np.searchsorted(tile_codes, tile_codes)]
    split_points = 1 + np.flatnonzero(np.diff(pair_offsets // _PAIRS_PER_BATCH))

    top_pairs = []
    popular_pairs = np.empty((3, 0), np.int64)
    for batch in np.split(np.arange(len(tile_codes)), split_points):
        offsets = starts[batch] - (np.cumsum(sizes[batch]) - sizes[batch])
        other_codes = codes[
            np.arange(sizes[batch].sum()) + np.repeat(offsets, sizes[batch])
        ]
        pair_keys = (
            np.repeat(tile_codes[batch], sizes[batch]) * len(title_ids) + other_codes
        )
        pair_keys, n_shared = np.unique(pair_keys, return_counts=True)
        pair_counts = np.array([*np.divmod(pair_keys, len(title_ids)), n_shared])
        pair_counts = pair_counts.compress(pair_counts[0] != pair_counts[1], axis=1)
        top_pairs.append(pair_counts[:, _best(*pair_counts, n_viewers, k)])
        swapped_pairs = pair_counts.compress(is_popular[pair_counts[1]], axis=1)[
            [1, 0, 2]
        ]
        popular_pairs = np.hstack([popular_pairs, swapped_pairs])
        popular_pairs = popular_pairs[
            :, np.argsort(popular_pairs[0] * len(title_ids) + popular_pairs[1])
        ]
        popular_pairs = popular_pairs[:, _best(*popular_pairs, n_viewers, k)]
    title, other, n_shared = np.hstack([*top_pairs, popular_pairs])
    title, n_others = np.unique(title, return_counts=True)
    unload_cols = [pa.repeat(baskets[name][0], len(title)) for name in UNLOAD_KEYS]
    title_cols = [*unload_cols, title_ids[title], n_viewers[title], is_popular[title]]
    pair_cols = [title_ids[other], n_viewers[other], n_shared]
    columns = [
        *title_cols,
        *(to_list_array(pa.array(values), n_others) for values in pair_cols),
    ]
    return pa.table(columns, list(_COUNT_FIELDS))


def _build_audiences(viewing_df: DataFrame, tile_viewers: int) -> DataFrame:
    """Collect and count each title's distinct ``viewers``; hot titles get a row per ``_salt``."""
    return (
        salt_hot_groups(viewing_df, _TITLE_KEYS, "customer_id", tile_viewers)
        .groupBy(*_TITLE_KEYS, "_salt")
        .agg(F.expr("sort_array(collect_set(customer_id)) AS viewers"))
        .selectExpr("*", "bigint(size(viewers)) AS n_viewers")
        .withColumn("row_id", F.monotonically_increasing_id())
    )


def _index_titles(audiences_df: DataFrame) -> DataFrame:
    """Return each title with its ``n_viewers`` and id; salted titles have a null ``row_id``."""
    unsalted_df = audiences_df.filter("_salt IS NULL").select(
        *_TITLE_KEYS, "n_viewers", "row_id"
    )
    salted_df = (
        audiences_df.filter("_salt IS NOT NULL")
        .groupBy(*_TITLE_KEYS)
        .agg(F.sum("n_viewers"))
    )
    titles_df = unsalted_df.union(salted_df.selectExpr("*", "NULL"))
    return number_rows(titles_df.orderBy("n_viewers", *_TITLE_KEYS), "title")


def _plan_tile_layout(
    titles_df: DataFrame, tile_viewers: int, titles_per_block: int
) -> pa.Table:
    """Compute each unload's totals, tiles and blocks. Titles above ``last_tiled`` are popular."""
    share_threshold = f"{window_sum_sql('n_viewings')} * {POPULAR_TITLE_SHARE}D"
    is_popular = f"n_viewers > least(greatest({share_threshold}, {POPULAR_TITLE_VIEWERS}), {tile_viewers:d}) AS is_hit"
    unloads_df = (
        titles_df.groupBy(*UNLOAD_KEYS, "n_viewers")
        .agg(F.expr("count(*) AS n_titles"), F.expr("max(title) AS last_title"))
        .selectExpr("*", "n_titles * n_viewers AS n_viewings")
        .selectExpr("*", is_popular)
        .groupBy(*UNLOAD_KEYS)
        .agg(
            F.expr("sum(n_titles) AS n_titles"),
            F.expr("sum(n_viewings) AS n_viewings"),
            F.expr("max(IF(is_hit, -1, last_title)) AS last_tiled"),
            F.expr(
                f"ceil(sum(IF(is_hit, 0, n_viewings)) / {tile_viewers:d}) AS n_tiles"
            ),
            F.expr(f"ceil(sum(n_titles) / {titles_per_block:d}) AS n_blocks"),
        )
    )
    layout = collect_model(unloads_df, "unloads")
    n_blocks = layout["n_blocks"].to_numpy()
    return layout.append_column("first_block", pa.array(np.cumsum(n_blocks) - n_blocks))


def _build_baskets(
    audiences_df: DataFrame, titles_df: DataFrame, layout_df: DataFrame
) -> DataFrame:
    """Build each multi-title ``basket``, with its popular titles (``hits``) and its ``tiles``."""

    def join_title_ids(
        viewers_df: DataFrame, ids_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        joined_df = join_summary(
            viewers_df.select(*join_keys, "viewers"),
            ids_df.select(*join_keys, "title"),
            join_keys,
        )
        return joined_df.selectExpr(
            *UNLOAD_KEYS, "title", "explode(viewers) AS customer_id"
        )

    unsalted_df = join_title_ids(
        audiences_df.filter("_salt IS NULL"),
        titles_df.filter("row_id IS NOT NULL"),
        [*UNLOAD_KEYS, "row_id"],
    )
    salted_df = join_title_ids(
        audiences_df.filter("_salt IS NOT NULL"),
        titles_df.filter("row_id IS NULL"),
        _TITLE_KEYS,
    )
    popular_sql = "filter(basket, title -> title > last_tiled) AS hits"
    tiles_sql = "transform(filter(basket, title -> title <= last_tiled), title -> title % n_tiles)"
    return (
        unsalted_df.union(salted_df)
        .repartition(*VIEWER_KEYS)
        .groupBy(*VIEWER_KEYS)
        .agg(F.expr("sort_array(collect_list(title)) AS basket"))
        .filter("size(basket) > 1")
        .join(layout_df, UNLOAD_KEYS)
        .selectExpr(
            *UNLOAD_KEYS,
            *_TILING_COLUMNS,
            "basket",
            popular_sql,
            f"array_distinct({tiles_sql}) AS tiles",
        )
    )


def _count_tiles_in_batches(
    baskets_df: DataFrame, titles_df: DataFrame, k: int, n_viewings: int
) -> DataFrame:
    """Count the pairs of all tiles, materializing one batch of tiles at a time."""
    first_ids_df = titles_df.groupBy("n_viewers").agg(F.min("title").alias("title"))
    audience_sizes, first_ids = (
        collect_model(first_ids_df, "sizes of audiences").sort_by("title").columns
    )
    audience_lookup = first_ids.to_numpy(), audience_sizes.to_numpy()

    def count_pairs(tile_baskets: pa.Table) -> pa.Table:
        return _count_tile_pairs(tile_baskets, audience_lookup, k)

    replicated_df = baskets_df.selectExpr(
        *UNLOAD_KEYS, *_TILING_COLUMNS, "explode(tiles) AS tile", "basket"
    )
    tile_sizes_df = replicated_df.groupBy(*UNLOAD_KEYS, "tile").agg(
        F.sum(F.size("basket")).alias("n_moved")
    )
    n_tiles, n_shuffled = tile_sizes_df.agg(F.count("*"), F.sum("n_moved")).first()
    n_batches = (
        min(n_tiles, math.ceil(n_shuffled / (WAVE_COPIES * n_viewings)))
        if n_tiles
        else 1
    )

    def count_batch(batch_id: int) -> DataFrame:
        batch_df = replicated_df.filter(
            F.pmod(F.xxhash64(*UNLOAD_KEYS, "tile"), F.lit(n_batches)) == batch_id
        )
        return materialize(
            batch_df.groupBy(*UNLOAD_KEYS, "tile").applyInArrow(
                count_pairs, to_ddl(_COUNT_FIELDS)
            )
        )

    return reduce(DataFrame.union, map(count_batch, range(n_batches)))


def _count_popular_title_pairs(
    baskets_df: DataFrame, popular_df: DataFrame
) -> DataFrame:
    """Count shared viewers per pair of popular titles, in both directions, with audience sizes.

    Each task gets a bounded slice of a few unloads, so it sees few distinct pairs, each many times.
    """
    pairs_df = (
        baskets_df.filter("size(hits) > 1")
        .hint("rebalance", *UNLOAD_KEYS)
        .selectExpr("hits", "explode(hits) AS low")
        .selectExpr("low", "explode(hits) AS high")
        .filter("low < high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("n_shared"))
        .selectExpr("stack(2, low, high, high, low) AS (title, other)", "n_shared")
    )
    others_df = popular_df.selectExpr("title AS other", "n_viewers AS other_viewers")
    return pairs_df.join(popular_df.select("title", "n_viewers"), "title").join(
        others_df, "other"
    )


def _top_k_for_popular_titles(
    popular_df: DataFrame, partials_df: DataFrame, baskets_df: DataFrame, k: int
) -> DataFrame:
    """Merge tiled and popular pairs into top ``k`` ``others`` and ``n_shared`` per popular title."""
    explode_pairs_sql = "inline(arrays_zip(others, other_viewers, n_shared))"
    tiled_df = partials_df.selectExpr(
        "title", "n_viewers", explode_pairs_sql
    ).withColumnRenamed("others", "other")
    pairs_df = tiled_df.unionByName(_count_popular_title_pairs(baskets_df, popular_df))
    return (
        top_k(pairs_df, ["title"], f"{_JACCARD_SQL} DESC, n_shared DESC, other", k)
        .groupBy("title")
        .agg(F.expr("sort_array(collect_list(struct(rank, other, n_shared))) AS best"))
        .join(popular_df, "title")
        .selectExpr(*UNLOAD_KEYS, "title", "best.other AS others", "best.n_shared")
    )


def _resolve_pair_titles(
    top_pairs_df: DataFrame, titles_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Return one row per pair with both title names. Both inputs need each title's ``block``.

    Each block gets its own partition, so its arrays are exploded only after their last shuffle.
    """

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_blocks, "block")

    names_df = titles_df.selectExpr(
        "title AS other", "gti AS other_gti", "n_viewers AS other_viewers"
    )
    referenced_df = (
        partition_by_block(top_pairs_df)
        .selectExpr("block", "explode(others) AS other")
        .distinct()
    )
    lookup_df = referenced_df.join(names_df.hint("merge"), "other")
    metrics = ["n_viewers", "other_viewers", "n_shared", f"{_JACCARD_SQL} AS jaccard"]
    return (
        partition_by_block(top_pairs_df)
        .join(partition_by_block(titles_df).hint("shuffle_hash"), ["block", "title"])
        .selectExpr("*", "posexplode(others) AS (place, other)")
        .withColumn("n_shared", F.expr("n_shared[place]"))
        .join(partition_by_block(lookup_df).hint("shuffle_hash"), ["block", "other"])
        .selectExpr(*_TITLE_KEYS, "place + 1 AS rank", "other_gti", *metrics)
    )


def find_similar_audiences(
    streams_df: DataFrame,
    k: int,
    tile_viewers: int = TILE_VIEWERS,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Return the top ``k`` other titles by Jaccard similarity of viewers, per unload and title."""
    spark = streams_df.sparkSession
    viewing_df = bind_to_session(copy_session(spark, _SETTINGS), watched(streams_df))
    audiences_df = materialize(_build_audiences(viewing_df, tile_viewers))
    titles_df = _index_titles(audiences_df)
    layout = _plan_tile_layout(
        titles_df, tile_viewers, math.ceil(block_pairs / max(k, 1))
    )
    n_viewings, n_blocks = (
        sum(layout[name].to_pylist()) for name in ("n_viewings", "n_blocks")
    )
    layout_df = broadcast_if_small(spark.createDataFrame(layout))
    id_type = "int" if sum(layout["n_titles"].to_pylist()) < 2**31 else "bigint"
    titles_df = titles_df.withColumn("title", F.col("title").cast(id_type))

    baskets_df = materialize(_build_baskets(audiences_df, titles_df, layout_df))
    counts_df = _count_tiles_in_batches(baskets_df, titles_df, k, n_viewings)
    title_layout_df = titles_df.join(layout_df, UNLOAD_KEYS)
    popular_df = broadcast_if_small(
        title_layout_df.filter("title > last_tiled").select(
            *UNLOAD_KEYS, "title", "n_viewers"
        )
    )
    popular_pairs_df = materialize(
        _top_k_for_popular_titles(
            popular_df, counts_df.filter("is_part"), baskets_df, k
        )
    )
    top_pairs_df = bind_to_session(
        spark,
        counts_df.filter("NOT is_part")
        .select(*popular_pairs_df.columns)
        .union(popular_pairs_df),
    )

    block_sql = "int(first_block + title % n_blocks) AS block"
    pair_exprs = [
        f"{id_type}(title) AS title",
        f"cast(others AS array<{id_type}>) AS others",
        "n_shared",
    ]
    return _resolve_pair_titles(
        top_pairs_df.join(layout_df, UNLOAD_KEYS).selectExpr(block_sql, *pair_exprs),
        title_layout_df.selectExpr(block_sql, *_TITLE_KEYS, "n_viewers", "title"),
        max(n_blocks, 1),
    )
