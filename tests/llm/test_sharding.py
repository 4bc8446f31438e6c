"""Tests for virtual-slot sharding and data movement during rebalancing."""

import zlib
from collections import Counter

import numpy as np

from segmentry.llm import jobs, sharding
from segmentry.llm.staging import materialize
from tests import plans
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
    generate_text,
)

ROWS = [
    (n, "a third are copies" if n % 3 == 0 else generate_text(n % 200, n))
    for n in range(3000)
]


def test_writes_edge_case_rows_once_with_contiguous_positions(spark, tmp_path):
    rows = [
        *ROWS,
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, "no id"),
        (None, None),
        ROWS[1],
    ]
    docs_df = create_documents_df(spark, rows)
    slot_map = sharding.update_slot_map(docs_df, f"{tmp_path}/maps", 4, n_slots=1024)
    written_df = sharding.write_shards(
        docs_df, slot_map, f"{tmp_path}/shards", file_bytes=50_000
    )
    actual = written_df.withColumn("n_bytes", sharding.record_size()).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {row.file for row in actual} == {"other"} and len(
        written_df.inputFiles()
    ) > 8
    shard_bytes = []
    for shard in range(4):
        shard_rows = sorted(
            (r.position, r.virtual_slot, r.n_bytes) for r in actual if r.shard == shard
        )
        positions, slots, sizes = zip(*shard_rows)
        assert list(positions) == list(range(len(shard_rows))) and list(
            slots
        ) == sorted(slots)
        assert {slot_map.shards[slot] for slot in slots} == {shard}
        shard_bytes.append(sum(sizes))
    assert max(shard_bytes) < 1.01 * min(shard_bytes)


def test_adding_a_shard_creates_new_version_with_minimal_data_movement(spark, tmp_path):
    docs_df = create_documents_df(spark, ROWS)
    map_dir = str(tmp_path)
    initial_map, unchanged_map, expanded_map = (
        sharding.update_slot_map(docs_df, map_dir, n) for n in (8, 8, 9)
    )
    assert [
        sharding.load_slot_map(spark, map_dir, version) for version in (1, None)
    ] == [initial_map, expanded_map]
    assert (unchanged_map.version, unchanged_map.shards) == (2, initial_map.shards)
    shard_bytes = np.bincount(expanded_map.shards, expanded_map.slot_bytes)
    assert len(shard_bytes) == 9 and shard_bytes.max() < 1.01 * shard_bytes.min()
    moved_df = sharding.find_moved_records(docs_df, unchanged_map, expanded_map).select(
        "shard", sharding.record_size()
    )
    assert sum(size for _, size in moved_df.collect()) < 1.05 * shard_bytes[8]
    assert moved_df.where("shard = 8").groupBy().sum().first()[1] == shard_bytes[8]


def test_rebalance_handles_oversized_slot_and_reduced_shard_count():
    sizes = np.array([1000, *[1] * 90])
    shards = sharding.rebalance(np.arange(91) % 7, sizes, 4, 0.0)
    assert sorted(np.bincount(shards, sizes)) == [30, 30, 30, 1000]


def test_empty_input_returns_uniform_slot_map_and_no_rows(spark, tmp_path):
    slot_map = sharding.update_slot_map(
        create_documents_df(spark, []), f"{tmp_path}/maps", 8
    )
    assert set(Counter(slot_map.shards).values()) == {sharding.N_SLOTS // 8}
    assert (
        sharding.write_shards(
            create_documents_df(spark, []), slot_map, f"{tmp_path}/shards"
        ).collect()
        == []
    )


def test_slot_shards_job_lists_written_records(spark):
    actual = jobs.slot_shards(spark, SAMPLE_DATA_DIR).toPandas().sort_values("doc_id")
    texts = [row["text"].encode() for row in load_sample_documents()]
    assert actual["size"].tolist() == [len(text) + 1 for text in texts]
    assert actual.text_crc32.tolist() == list(map(zlib.crc32, texts))
    shard_bytes = actual.groupby("shard")["size"].sum()
    assert (
        shard_bytes.index.tolist() == list(range(8))
        and shard_bytes.max() < 1.01 * shard_bytes.min()
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path):
    docs_df = materialize(
        create_documents_df(
            spark, [(n, "x" * 99, None, f"s{n % 3 and n}") for n in range(1800)]
        )
    )
    slot_map = sharding.update_slot_map(docs_df, f"{tmp_path}/maps", 2, key="source")
    with plans.capture_plans(spark) as executed_plans:
        written_df = sharding.write_shards(
            docs_df, slot_map, f"{tmp_path}/shards", file_bytes=6000
        )
    actual = written_df.select("*", "_metadata.file_path").toPandas()
    assert sorted(actual.doc_id) == list(range(1800))
    assert actual[actual.source == "s0"].shard.nunique() == 1
    assert actual.file_path.value_counts().max() < 150
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in actual.groupby("shard").position
    )
    assert (
        sum(
            "text" in scan["ReadSchema"]
            for scan in plans.find_table_scans(executed_plans, "scratch")
        )
        == 1
    )
