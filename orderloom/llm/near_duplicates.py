"""Near-duplicate document detection using min-max hashing and LSH banding.

Documents with identical shingle sets are deduplicated first. The remaining documents are bucketed
by each band of their signatures, and buckets with the same minimum document id (the leader) form a
candidate group. Candidate groups are split into tiles. Each task compares the full shingle sets in
one tile and returns only the edges needed to span its connected components, never all pairs.

The leader is replicated to every tile of its group, which usually connects a large cluster of near
duplicates in one pass. Multi-tile groups that still contain several components get an exact second
pass: documents with too many unique shingles are pruned, and those outside the group's largest
component are compared against every tile.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays, shingles
from orderloom.llm.columns import map_texts, salt_groups
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.sources.scratch import materialize

TILE_SHINGLES = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    bands: int = 40,
    band_rows: int = 5,
    tile_docs: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the minimum id in a connected component of matches. Every match is verified
    on the full sets. The default bands miss a pair with similarity 0.8 about once in eight million;
    lower thresholds need fewer rows per band. ``tile_docs`` affects performance, not the result.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are never
    truncated. Rows with the same id belong to one component and can match on any of their texts.
    Rows with a null id are excluded from matching and get a null ``component_id``. Other columns
    are dropped. Empty input returns no rows.
    """
    if bands % 2:
        raise ValueError(
            "bands must be even: one half holds minima and the other maxima"
        )
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    sketch = _build_minhash_sketch(F.col("text"), shingle_words, bands, band_rows)
    sketches = materialize(
        texts.select("doc_id", sketch.alias("of")).select("doc_id", "of.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    # Deduplicate identical shingle sets into one node, identified by the minimum document id.
    shared_columns = [F.first(name).alias(name) for name in ("n_shingles", "bands")]
    nodes = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), *shared_columns
        )
    )
    duplicate_edges = join_lookup(
        valid_sketches.select("doc_id", "digest"), nodes, ["digest"], "inner"
    )
    duplicate_edges = materialize(
        duplicate_edges.filter("doc_id != node").select("doc_id", "node")
    )
    candidates = _build_candidate_groups(nodes)

    # The candidate set grows with the corpus, so always use a shuffle join.
    candidate_ids = candidates.select(
        F.explode(F.array("node", "leader")).alias("doc_id")
    ).distinct()
    shingle_sets = materialize(
        texts.join(candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .distinct()
        .select(
            F.col("doc_id").alias("node"),
            _build_shingle_set(F.col("text"), shingle_words).alias("set"),
        )
    )

    min_similarity = Fraction(str(threshold)).limit_denominator(1_000_000)
    row_weight = F.greatest(F.lit(1 / tile_docs), F.col("n_shingles") / TILE_SHINGLES)
    tiled = salt_groups(candidates, ["leader"], "node", row_weight)
    assignments = tiled.select(
        "leader", "part", F.explode(F.array("node", "leader")).alias("node")
    )
    edges = _verify_candidates(
        assignments.distinct().withColumn("label", F.col("node")),
        shingle_sets,
        min_similarity,
    )
    components = connected_components(edges.union(duplicate_edges))

    unresolved = _get_unresolved_candidates(tiled.filter("parts > 1"), components)
    if not unresolved.isEmpty():
        remaining = _prune_candidates(unresolved, shingle_sets, min_similarity)
        edges = materialize(
            _verify_candidates(
                _assign_comparison_tiles(remaining, row_weight),
                shingle_sets,
                min_similarity,
            )
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components))

    labelled = join_lookup(
        sketches, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def deduplicate_by_group(
    docs: DataFrame,
    groups: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group, preserving all columns.

    Ties on id are broken by text in ascending order. All rows with a null id are kept.
    """
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    keyed_docs = docs.select(
        F.col(id_column).alias("doc_id"), F.struct("*").alias("doc")
    )
    representatives = keyed_docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = top_n_per_group(
        representatives, ["doc_id"], [F.col("doc")[text_column]], 1, "place"
    )
    return deduplicated.select("doc.*").union(docs.filter(F.col(id_column).isNull()))


def _build_minhash_sketch(
    text: Column, shingle_words: int, bands: int, band_rows: int
) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = shingles.build_shingle_sets(texts, shingle_words)
        band_keys = shingles.compute_band_keys(
            shingles.compute_min_max_signatures(shingle_sets, bands * band_rows // 2),
            bands,
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in shingle_sets
                ]
            ),
            "bands": arrays.to_list_array(
                band_keys.ravel(), bands * np.arange(len(shingle_sets) + 1)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        text, compute_sketches, "n_shingles long, digest binary, bands array<long>"
    )


def _build_shingle_set(text: Column, shingle_words: int) -> Column:
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            shingles.build_shingle_sets(texts, shingle_words), pa.list_(pa.int64())
        )

    return map_texts(text, compute_shingle_sets, "array<long>")


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with each distinct ``leader`` of its LSH buckets, excluding itself."""
    node_bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    candidates = join_lookup(
        node_bands, buckets.filter("size > 1"), ["band"], "inner"
    ).filter("node != leader")
    return materialize(candidates.select("leader", "node", "n_shingles").distinct())


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return edges between the ``label`` values of similar nodes within each tile.

    The columns of ``assignments`` other than ``node`` and ``label`` form the tile key.
    """
    label_type = dict(assignments.dtypes)["label"]

    def build_edges(tile: pa.Table) -> pa.Table:
        values, offsets = arrays.flatten_lists(tile["set"].combine_chunks())
        root_indices = shingles.cluster_similar_sets(values, offsets, min_similarity)
        return pa.table(
            {"node": tile["label"], "root": tile["label"].take(root_indices)}
        )

    return (
        join_lookup(assignments, shingle_sets, ["node"], "inner")
        .groupBy(*assignments.drop("node", "label").columns)
        .applyInArrow(build_edges, f"node {label_type}, root {label_type}")
        .filter("node != root")
    )


def _get_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidates in groups with multiple components, with the component id as ``label``."""
    labelled = join_lookup(candidates, components, ["node"]).select(
        "leader", "node", "n_shingles", F.coalesce("root", "node").alias("label")
    )
    group_stats = labelled.groupBy("leader").agg(
        (F.min("label") < F.max("label")).alias("is_split"),
        F.min("n_shingles").alias("smallest"),
    )
    return materialize(
        join_lookup(labelled, group_stats.filter("is_split"), ["leader"], "inner")
    )


def _prune_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Drop candidates whose Jaccard similarity upper bound is below ``min_similarity``.

    The bound uses the shingles a candidate shares with all other candidates combined. This runs in
    linear time and eliminates large groups of documents that have only a passage in common.
    """
    node_shingles = shingle_sets.join(candidates, "node", "left_semi").select(
        "node", F.explode("set").alias("of")
    )
    frequencies = node_shingles.groupBy("of").agg(
        F.min("node").alias("node"), F.count("*").alias("sets")
    )
    unique_counts = (
        frequencies.filter("sets = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    # For an id with multiple texts, count the shingles of all of them so pruning is conservative.
    total_counts = shingle_sets.groupBy("node").agg(F.sum(F.size("set")).alias("held"))
    with_counts = join_lookup(
        candidates, total_counts.join(unique_counts, "node", "left"), ["node"]
    )

    max_intersection = F.least(F.col("held") - F.zeroifnull("own"), "n_shingles")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    can_match = (
        min_similarity.denominator * max_intersection
        >= min_similarity.numerator * min_union
    )
    return materialize(
        with_counts.filter(can_match).select("leader", "node", "n_shingles", "label")
    )


def _assign_comparison_tiles(candidates: DataFrame, row_weight: Column) -> DataFrame:
    """Assign candidates to tile pairs for pairwise comparison within each candidate group.

    Every pair of candidates is covered unless both are in the group's largest component.
    """
    component_weights = candidates.groupBy("leader", "label").agg(
        F.sum(row_weight).alias("load")
    )
    tile_counts = component_weights.groupBy("leader").agg(
        F.max(F.struct("load", "label"))["label"].alias("main_label"),
        F.ceil(F.max("load")).alias("main_tiles"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_tiles"),
    )
    with_counts = join_lookup(
        candidates,
        materialize(tile_counts.filter("other_tiles > 0")),
        ["leader"],
        "inner",
    )

    is_main = F.col("label") == F.col("main_label")
    node_hash = F.xxhash64("node")
    other_tiles = F.col("other_tiles")
    main_tiles = F.col("main_tiles")
    tile = F.when(is_main, other_tiles + F.pmod(node_hash, main_tiles)).otherwise(
        F.pmod(node_hash, other_tiles)
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(is_main, other_tiles).otherwise(other_tiles + main_tiles) - 1
    )
    return with_counts.withColumn("partner", F.explode(paired_tiles)).select(
        *("leader", "node", "label"),
        F.least(tile, "partner").alias("first_tile"),
        F.greatest(tile, "partner").alias("second_tile"),
    )
