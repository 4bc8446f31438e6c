"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source is a stream of words: its documents are reshuffled every epoch and split into fixed-size
blocks. The van der Corput sequence maps each slot of the mix to a point, and the cumulative weights
map each point to a source. A source's n-th slot is assigned its n-th block. The full mix therefore
matches the target word counts exactly, and every prefix is within a few blocks of the target ratios.

Edge cases: null or blank text has no words and is never sampled. A null source is treated as a
regular source and sorts last. Rows with the same id (including null) and source form one document,
and their sizes are summed. Other columns are ignored. Empty input produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.staging import literal_table, materialize, with_exclusive_prefix_sum
from segmentry.llm.words import WORD_PATTERN
from segmentry.operators.bounded import collect_parameters

# A mapping from source to weight (default 0), or a function from the sorted sources to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

_SOURCE_FIELDS = (
    "source string, stream int, source_size long, target double, quota long, "
    "first_point long, end_point long"
)


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a mix. Contains no document text.

    ``documents``: ``doc_id, source, size``, plus the source's ``source_size`` and ``target``.
    ``spans``: each row places ``n_words`` words of a document, starting at ``first_word``, at
    ``offset`` in the block for ``slot``, for a given ``epoch``. Slots are ordered but not consecutive.
    """

    documents: DataFrame
    spans: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled including repeats."""
        word_counts = self.spans.groupBy(_null_safe_key()).agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.documents.select("*", _null_safe_key()).join(
            word_counts, "key", "left"
        )
        return joined.drop("key").fillna({"taken": 0})

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples it, with ``epoch`` and ``slot``.

        Texts are never truncated: the document that crosses a source's target is included if at
        least half of it is sampled. Existing ``epoch`` and ``slot`` columns are replaced.
        """
        contains_midpoint = (
            "(size - 1) div 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        doc_epochs = self.spans.filter(contains_midpoint).select(
            _null_safe_key(), "epoch", "slot"
        )
        rows = docs.drop("epoch", "slot").select(
            _null_safe_key(), F.struct("*").alias("row")
        )
        return rows.join(doc_epochs.hint("shuffle_hash"), "key").select(
            "row.*", "epoch", "slot"
        )


def _null_safe_key():
    """Build the join key as a struct so that null fields match."""
    return F.expr("struct(bigint(doc_id) AS doc_id, source) AS key")


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources.

    The targets sum to less than ``total`` only if every source with a nonzero weight is capped.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    words_left = Fraction(total)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        targets[source] = min(
            Fraction(caps[source]), words_left * shares[source] / weight_left
        )
        words_left -= targets[source]
        weight_left -= shares[source]
    return targets


def _plan_sources(
    sizes: Mapping[str | None, int],
    weights: Weights,
    total: int,
    max_epochs: int,
    block_words: int,
) -> list[dict]:
    """Compute each source's target, integer word quota and point interval (one point per block)."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    shares = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    targets = allocate_capped_targets(
        shares, [max_epochs * sizes[name] for name in sources], total
    )
    quotas = [
        round(end) - round(start)
        for start, end in pairwise(accumulate(targets, initial=0))
    ]
    boundaries = list(
        accumulate((-(-quota // block_words) for quota in quotas), initial=0)
    )
    return [
        {
            "source": source,
            "stream": stream,
            "source_size": sizes[source],
            "target": float(targets[stream]),
            "quota": quotas[stream],
            "first_point": boundaries[stream],
            "end_point": boundaries[stream + 1],
        }
        for stream, source in enumerate(sources)
    ]


def _schedule_blocks(sources: DataFrame, n_blocks: int) -> DataFrame:
    """Assign source blocks to the slots of the mix, returning ``slot, stream, block``.

    A slot's point is its bit-reversed index. The slot count is a power of two, so every point
    occurs exactly once. Slots whose points fall beyond the last source's interval stay empty.
    """
    bits = max(1, (n_blocks - 1).bit_length())
    point_expr = " | ".join(
        f"shiftleft(bigint(getbit(id, {n})), {bits - 1 - n})" for n in range(bits)
    )
    slots = sources.sparkSession.range(2**bits).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    # Bin the points into at most 65,536 cells to turn the range join into an equi-join.
    cell_bits = max(0, bits - 16)
    cells = F.expr(
        f"explode(sequence(first_point >> {cell_bits}, (end_point - 1) >> {cell_bits}))"
    )
    intervals = sources.filter("quota > 0").withColumn("cell", cells)
    assigned = (
        slots.withColumn("cell", F.shiftright("point", cell_bits))
        .join(F.broadcast(intervals), "cell")
        .filter("point >= first_point AND point < end_point")
        .select("slot", "stream", F.shiftright("slot", (bits + 1) // 2).alias("range"))
    )
    return with_exclusive_prefix_sum(
        assigned, "block", F.lit(1), ["stream"], ["range", "slot"]
    ).drop("range")


def _blocks(
    documents: DataFrame, n_documents: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of each ``stream``."""
    range_bits = n_documents.bit_length() // 2 + 1
    doc_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
        .withColumn(
            "range", F.expr(f"epoch * {2**range_bits}L + (draw >> {64 - range_bits})")
        )
    )
    with_offsets = with_exclusive_prefix_sum(
        doc_epochs, "start", F.col("size"), ["stream"], ["range", "draw", "doc_id"]
    )
    block_range_expr = (
        f"sequence(start div {block_words:d}, (stop - 1) div {block_words:d})"
    )
    return (
        with_offsets.filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn("block", F.explode(F.expr(block_range_expr)))
        .withColumn("begin", F.greatest("start", F.col("block") * block_words))
        .selectExpr(
            *["stream", "block", "source", "doc_id", "size", "epoch"],
            f"begin % {block_words:d} AS offset",
            "begin - start AS first_word",
            f"least(stop, (block + 1) * {block_words:d}) - begin AS n_words",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_words`` words (default: the size of ``docs``), weighted by ``source``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. The plan depends on the rows and ``seed``, not on partitioning. Texts are
    read once and never shuffled. Sources are collected to the driver; over 100,000 raise an error.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    stats = collect_parameters(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")), "sources"
    )
    source_sizes = {source: size for source, size, _ in stats}
    total = sum(source_sizes.values()) if total_words is None else total_words
    plan = _plan_sources(source_sizes, weights, total, max_epochs, block_words)

    sources = literal_table(docs.sparkSession, plan, _SOURCE_FIELDS)
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    documents = doc_sizes.join(source_lookup, F.expr("source <=> name"))
    blocks = _blocks(documents, sum(n_rows for *_, n_rows in stats), block_words, seed)
    schedule = _schedule_blocks(sources, plan[-1]["end_point"] if plan else 0)
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        schedule.join(blocks, ["stream", "block"]).drop("stream"),
    )
