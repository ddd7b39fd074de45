"""Weighted source mixing, interleaved so that every window of the schedule stays in proportion.

Each source's documents are shuffled, concatenated, repeated as needed and split into fixed-size
blocks. Each source is also assigned an interval of a shared integer range, with one point per
block. The low-discrepancy van der Corput sequence visits those points evenly, and the n-th visit
to a source's interval schedules its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import split_words
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import running_totals
from orderloom.sources.scratch import materialize


def compute_document_sizes(
    docs: DataFrame,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (word count by default).

    Null or negative sizes count as 0. Null sources and ids are valid grouping keys. Rows with the
    same id and source are treated as one document and their sizes summed. Other columns are dropped.
    """
    size = F.size(split_words(F.col("text"))) if size is None else size
    row_sizes = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    return materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    sources = materialize(sizes.select("source").distinct())
    numbered = running_totals(
        sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit([*map(float, weights)])[weight_idx].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Compute each source's ``source_size`` and its ``target`` size in the mix.

    ``weights`` must have ``source`` and ``weight`` columns. A budget of ``budget_ratio`` times the
    corpus size is allocated by weight. Each source is capped at ``max_epochs`` times its own size,
    and any excess is redistributed to the others. Sources without a positive weight get 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(join_lookup(totals, weights, ["source"], match_nulls=True))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)

    # Water-filling: the allocation per unit of weight increases as more sources reach their cap.
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * budget_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return sources.select(
        "source", "source_size", F.least(cap, weight * scale).alias("target")
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the mix plan, with one row per document segment, split at block boundaries.

    ``slot`` is the block's index in training order and ``offset`` is the segment's position in the
    block. The segment covers ``length`` units starting at ``first`` in document ``doc_id``, which
    has ``size`` units, during the given ``epoch`` of its ``source``. Each source contributes its
    target rounded to an integer, so only its last block and last document can be truncated.

    Documents of size 0 have no segments, and long documents span multiple blocks. The plan is
    deterministic regardless of input partitioning. Empty input yields an empty plan.
    """
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    )
    quotas = quotas.filter("quota > 0")
    doc_epochs = join_lookup(
        sizes.filter("size > 0"), quotas, ["source"], "inner", match_nulls=True
    )
    doc_epochs = doc_epochs.withColumn(
        "epoch", F.expr("explode(sequence(0, (quota - 1) div source_size))")
    )
    shuffle_order = [
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "epoch", "doc_id"),
        F.col("doc_id"),
    ]
    doc_spans = (
        running_totals(doc_epochs, ["source"], shuffle_order, {"end": F.col("size")})
        .withColumns(
            {"start": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
        )
        .filter("start < quota")
    )

    overlapping_blocks = F.expr(
        f"explode(sequence(start div {block_size}, (end - 1) div {block_size}))"
    )
    block_start = F.col("block") * block_size
    segment_start = F.greatest("start", block_start)
    segments = doc_spans.withColumn("block", overlapping_blocks).select(
        *("source", "block", "doc_id", "size", "epoch"),
        (segment_start - block_start).alias("offset"),
        (segment_start - F.col("start")).alias("first"),
        (F.least("end", block_start + block_size) - segment_start).alias("length"),
    )
    block_counts = quotas.select(
        "source", F.expr(f"(quota - 1) div {block_size} + 1").alias("blocks")
    )
    return join_lookup(
        segments,
        schedule_blocks(block_counts),
        ["source", "block"],
        "inner",
        match_nulls=True,
    ).select("slot", "offset", "source", "doc_id", "size", "epoch", "first", "length")


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return one row per ``slot`` with its assigned ``source`` and ``block`` index.

    ``sources`` must have a ``blocks`` count of at least 1 per source. Step i of the van der Corput
    sequence is the bit reversal of i, and out-of-range points are skipped. The number of earlier
    steps within an interval has a closed form, so ranking needs no sort and is unaffected by skew
    in source sizes.
    """
    end_offsets = running_totals(
        sources, [], [F.asc_nulls_last("source")], {"end": F.col("blocks")}
    )
    intervals = materialize(
        end_offsets.withColumn("start", F.col("end") - F.col("blocks"))
    )
    num_sources, total_blocks = intervals.agg(
        F.count("*"), F.zeroifnull(F.max("end"))
    ).first()
    num_bits = max(1, total_blocks.bit_length())

    def reverse_bits(value: Column) -> Column:
        return F.conv(F.reverse(F.lpad(F.bin(value), num_bits, "0")), 2, 10).cast(
            "long"
        )

    def count_earlier_steps_below(reversed_point: str) -> Column:
        """Sum over set bits, each covering a range of lower points whose steps share low bits."""
        terms = (
            f"getbit({reversed_point}, {bit}) * shiftright("
            f"step - ({reversed_point} & {(1 << bit) - 1}) + {(2 << bit) - 1}, {bit + 1})"
            for bit in range(num_bits)
        )
        return F.expr(" + ".join(terms))

    # Bin the range join so that each point is compared only with nearby intervals.
    bin_width = total_blocks // max(1024, num_sources) + 1
    binned_intervals = intervals.select(
        *("source", "start", "end"),
        reverse_bits(F.col("start")).alias("reversed_start"),
        reverse_bits(F.col("end")).alias("reversed_end"),
        F.expr(
            f"explode(sequence(start div {bin_width}, (end - 1) div {bin_width}))"
        ).alias("bin"),
    )
    steps = (
        sources.sparkSession.range(1 << num_bits)
        .select(F.col("id").alias("step"), reverse_bits(F.col("id")).alias("point"))
        .filter(F.col("point") < total_blocks)
        .withColumns(
            {
                "bin": F.expr(f"point div {bin_width}"),
                "reversed_total": reverse_bits(F.lit(total_blocks)),
            }
        )
    )
    matched_steps = join_lookup(
        steps,
        binned_intervals,
        ["bin"],
        "inner",
        where=F.expr("start <= point AND point < end"),
    )
    block = count_earlier_steps_below("reversed_end") - count_earlier_steps_below(
        "reversed_start"
    )
    slot = count_earlier_steps_below("reversed_total")
    return matched_steps.select(slot.alias("slot"), "source", block.alias("block"))


def compute_document_usage(
    sizes: DataFrame, targets: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return each document with the units used (``taken``) and its source's size and target."""
    usage = plan.groupBy("doc_id", "source").agg(F.sum("length").alias("taken"))
    sizes_with_usage = join_lookup(
        sizes, usage, ["doc_id", "source"], match_nulls=True
    ).fillna(0, "taken")
    return join_lookup(sizes_with_usage, targets, ["source"], match_nulls=True)


def materialize_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the full rows of ``docs`` in plan order, once per occurrence in the plan.

    Text is never truncated: a source's last document is included if the plan uses at least half.
    """
    occurrences = (
        plan.groupBy("doc_id", "source", "epoch", "size")
        .agg(
            F.min(F.struct("slot", "offset")).alias("place"),
            F.sum("length").alias("taken"),
        )
        .filter("2 * taken >= size")
        .select("doc_id", "source", "place.*")
    )
    keyed_docs = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        F.struct("*").alias("doc"),
    )
    scheduled_docs = join_lookup(
        keyed_docs, occurrences, ["doc_id", "source"], "inner", match_nulls=True
    )
    return scheduled_docs.orderBy("slot", "offset").select("doc.*")
