"""Tests that compare corpus-wide counts with a ``Counter``, with and without relay stages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from segmentry.llm.corpus_counts import decode_response_counts, compute_corpus_counts
from segmentry.llm.words import mix64

N_BLOCKS, N_SHARDS = 24, 30


def generate_count_block(block_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate up to 200 of 1,000 keys plus one shared by all blocks, with counts from 0 to 2**40."""
    rng = np.random.default_rng(block_id)
    keys = np.unique(mix64(np.append(rng.integers(2, 1000, 200), 1).astype(np.uint64)))
    return keys, rng.choice([0, 0, 1, 2, 254, 255, 2**40], len(keys))


@pytest.mark.parametrize(
    "fan_out", [N_SHARDS, 6, 4], ids=["direct", "relayed", "relayed twice"]
)
def test_each_block_receives_global_counts_in_at_most_fan_out_rows(spark, fan_out):
    local_counts = [generate_count_block(block_id) for block_id in range(N_BLOCKS)]
    expected_totals = Counter()
    for keys, counts in local_counts:
        expected_totals.update(dict(zip(keys.tolist(), counts.tolist())))

    def get_local_counts(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return local_counts[row["block"][0].as_py()]

    blocks = spark.range(N_BLOCKS).toDF("block")
    responses = compute_corpus_counts(
        blocks, get_local_counts, 200 * N_SHARDS - 1, 200, fan_out
    ).toArrow()
    assert pc.sum(responses["n_counted"]).as_py() == sum(
        total > 0 for total in expected_totals.values()
    )
    for block_id, (keys, _) in enumerate(local_counts):
        block_responses = responses.filter(pc.equal(responses["block"], block_id))
        assert decode_response_counts(block_responses).tolist() == [
            expected_totals[key] for key in keys.tolist()
        ]
        assert len(block_responses) <= fan_out


def test_empty_input_with_relay_stages_returns_no_responses(spark):
    blocks = spark.range(0).toDF("block")
    assert compute_corpus_counts(blocks, lambda row: (), 1000, 100, fan_out=4).isEmpty()


def test_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError, match="fan-out"):
        compute_corpus_counts(
            spark.range(1).toDF("block"), lambda row: (), 1000, 100, fan_out=1
        )
