"""Cores: groups of near-duplicates proven to form a clique without any pairwise comparisons.

Suppose a set is missing `m` shingles of a centre `C` and has `e` extra ones. Two such sets have an
intersection of at least `|C| - m1 - m2` shingles and a union of at most `|C| + e1 + e2`. Their
Jaccard similarity therefore exceeds `t` if each satisfies `m + t * e < (1 - t) * |C| / 2`.

The bound holds for any centre, so the choice only affects the size of the core. A group's centre
is the consensus of one of its blocks: the shingles present in most of that block's sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    size,
    struct,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm.arrays import sequence_indices
from pennytrail.llm.frames import broadcast_if_small, checkpoint, task_count
from pennytrail.llm.shingles import shingle_sets

_BLOCK_KEYS = ["leader", "block"]

# Prevents rounding errors from including a set that is just outside the bound.
_MARGIN = 1e-6


def find_core_links(
    grouped_sets: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    width: int,
    threshold: float,
) -> DataFrame:
    """Return the `set_id`, `root` and `links` of each set that belongs to a core.

    `root` is the core's smallest set id, and `links` is the total row count of its other sets.
    `grouped_sets` has one row per set, with its `copies`, its group's `leader` and its `block` in
    that group. `with_texts` adds the `text` column. Each text is compared once, with its centre.
    """

    def compute_centres(blocks: pa.Array) -> pa.Array:
        block_centres = (
            consensus_set(shingle_sets(texts.values, width)) for texts in blocks
        )
        return pa.array(
            [centre.view(np.int64) for centre in block_centres], pa.list_(pa.int64())
        )

    def check_membership(blocks: pa.Array, centres: pa.Array) -> pa.Array:
        sets = (shingle_sets(texts.values, width) for texts in blocks)
        hashes = (centre.values.to_numpy().view(np.uint64) for centre in centres)
        masks = [in_core(*pair, threshold) for pair in zip(sets, hashes, strict=True)]
        return pa.array(masks, pa.list_(pa.bool_()))

    first_blocks = grouped_sets.groupBy("leader").agg(F.min("block").alias("block"))
    sample_sets = checkpoint(
        grouped_sets.join(first_blocks, _BLOCK_KEYS, "semi"), "voters"
    )
    centre = arrow_udf(compute_centres, "array<bigint>")("members.text").alias("centre")
    centres = checkpoint(
        _group_by_block(with_texts(sample_sets)).select("leader", centre), "centres"
    )
    centres = broadcast_if_small(centres, 8 * size("centre"))

    core_mask = arrow_udf(check_membership, "array<boolean>").asNondeterministic()(
        "members.text", "centre"
    )
    core_members = checkpoint(
        skew_aware_join(
            _group_by_block(with_texts(grouped_sets)), centres, ["leader"], "inner"
        )
        .select(
            "leader", "members.set_id", "members.copies", core_mask.alias("is_inside")
        )
        .select("leader", inline(arrays_zip("set_id", "copies", "is_inside")))
        .where("is_inside"),
        "inside",
    )
    cores = core_members.groupBy("leader").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n")
    )
    links = (col("n") - col("copies")).alias("links")
    return skew_aware_join(core_members, cores, ["leader"], "inner").select(
        "set_id", "root", links
    )


def consensus_set(sets: list[np.ndarray]) -> np.ndarray:
    """Return the values present in more than half of the sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def in_core(sets: list[np.ndarray], centre: np.ndarray, threshold: float) -> np.ndarray:
    """Flag sets close enough to the centre to guarantee pairwise similarity above `threshold`."""
    sizes = np.array(list(map(len, sets)))
    overlap = np.bincount(
        sequence_indices(sizes), np.isin(np.concatenate(sets), centre), len(sets)
    )
    cost = len(centre) - overlap + threshold * (sizes - overlap)
    return cost < (1 - threshold) * len(centre) / 2 - _MARGIN


def _group_by_block(texts: DataFrame) -> DataFrame:
    members = collect_list(struct("set_id", "copies", "text")).alias("members")
    return (
        texts.repartition(task_count(texts.sparkSession), *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .agg(members)
    )
