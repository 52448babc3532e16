"""Candidate pair generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie over one band of the signatures, stored as a sorted table. Two sets with
similarity `s` share a prefix of `d` digits with probability `s**d`, so shorter prefixes improve
recall but produce more candidates. Prefix length is chosen per set: sparse nodes are always used,
while dense nodes are used only as needed to reach the target recall at the similarity threshold.
This avoids pairing sets that only share boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    struct,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm.arrays import mix64
from pennytrail.llm.frames import broadcast_if_small, checkpoint
from pennytrail.llm.shingles import min_hashes

# Number of digits in a 64-bit label. Each digit is one byte of a MinHash value.
DIGITS = 8

RECALL = 0.999999


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds a pair with similarity `threshold` with probability `recall`.

    Recall is higher for more similar pairs. `trees` is the number of tries. A node is sparse if it
    holds at most `sparse_node` sets, and dense otherwise.
    """

    threshold: float
    recall: float = RECALL
    trees: int = 50
    sparse_node: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shortest_prefix
        ):
            raise ValueError("These trees cannot reach that recall at that threshold")

    @property
    def shortest_prefix(self) -> int:
        """The maximum depth that meets the target recall when used in all trees, or 0 if none."""
        max_log_miss = math.log1p(-self.recall) / self.trees
        return max(
            (d for d in range(1, DIGITS + 1) if self._log_miss(d) <= max_log_miss),
            default=0,
        )

    def neighbourhoods(self, sets_df: DataFrame) -> DataFrame:
        """Return `set_id` and `leaders` for each set that has a candidate match.

        The input has `set_id` and `labels` (see `forest_labels`). `leaders` maps each tree to the
        minimum set id under the set's chosen prefix. Two sets are a candidate pair if they have the
        same leader in any tree.
        """
        paths_df = checkpoint(self._paths(sets_df), "paths")
        open_nodes_df = broadcast_if_small(
            checkpoint(self._opened_crowded_nodes(paths_df), "opened")
        )
        eligible_paths_df = skew_aware_join(
            paths_df, open_nodes_df, ["node"], "left"
        ).where((col("size") <= self.sparse_node) | col("is_open"))
        leader_entry = struct("tree", "leader")
        return (
            eligible_paths_df.repartition("set_id")
            .groupBy("set_id", "node.tree")
            .agg(F.min("leader").alias("leader"))
            .groupBy("set_id")
            .agg(map_from_entries(collect_list(leader_entry)).alias("leaders"))
        )

    def _paths(self, sets_df: DataFrame) -> DataFrame:
        """Return one row per set and shared trie `node`, with the node's `size` and `leader`."""
        leaves_df = sets_df.select(
            "set_id", posexplode("labels").alias("tree", "label")
        )
        sort_cols = ("tree", "label", "set_id")
        sorted_df = leaves_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        prefix_filter = partial(_filter_shared_prefixes, digits=self.shortest_prefix)
        leaves_df = checkpoint(
            sorted_df.mapInArrow(prefix_filter, leaves_df.schema), "leaves"
        )

        def build_node_key(depth: int) -> Column:
            prefix = shiftright("label", 8 * (DIGITS - depth))
            return struct("tree", lit(depth).alias("depth"), prefix.alias("prefix"))

        path_nodes = array(
            *map(build_node_key, range(self.shortest_prefix, DIGITS + 1))
        )
        paths_df = leaves_df.select("set_id", explode(path_nodes).alias("node"))
        node_stats_df = paths_df.groupBy("node").agg(
            count("*").alias("size"), F.min("set_id").alias("leader")
        )
        return skew_aware_join(
            paths_df, node_stats_df.where(col("size") > 1), ["node"], "inner"
        )

    def _opened_crowded_nodes(self, paths_df: DataFrame) -> DataFrame:
        """Return the dense nodes that at least one set needs to reach the target recall.

        Each set uses the same depth cutoff in all of its trees.
        """
        dense_nodes = paths_df.where(col("size") > self.sparse_node).groupBy("set_id")
        dense_nodes = dense_nodes.agg(collect_list("node").alias("nodes"))
        # Increase in log miss probability from stopping at depth d + 1 instead of ascending to d.
        skip_costs = lit(
            [self._log_miss(d + 1) - self._log_miss(d) for d in range(DIGITS)]
        )
        miss_budget = math.log1p(-self.recall) - self.trees * self._log_miss(
            self.shortest_prefix
        )

        def meets_recall(level: Column) -> Column:
            skipped_depths = F.filter("nodes.depth", lambda depth: depth < level)
            return (
                aggregate(skipped_depths, lit(0.0), lambda acc, d: acc + skip_costs[d])
                <= miss_budget
            )

        levels = sequence(lit(self.shortest_prefix), lit(DIGITS))
        return (
            dense_nodes.withColumn("level", array_max(F.filter(levels, meets_recall)))
            .select("level", explode("nodes").alias("node"))
            .where(col("node.depth") >= coalesce("level", lit(0)))
            .select("node", lit(True).alias("is_open"))
            .distinct()
        )

    def _log_miss(self, depth: int) -> float:
        """Return the log probability that one tree misses a pair at the threshold at `depth`."""
        return math.log(max(1 - self.threshold**depth, 1e-300))


def forest_labels(sets: list[np.ndarray], num_trees: int, seed: int = 1) -> np.ndarray:
    """Return a sets-by-trees matrix of labels, each encoding a root-to-leaf path."""
    signatures = min_hashes(sets, num_trees * DIGITS, seed).astype(np.uint64)
    return np.ascontiguousarray(mix64(signatures), dtype=np.uint8).view("<i8")


def _filter_shared_prefixes(
    batches: Iterator[pa.RecordBatch], digits: int
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted leaves that share a prefix of length `digits` with an adjacent row.

    The first and last rows of a batch are always kept, since they may match a row in another batch.
    """
    for batch in batches:
        prefixes = batch["label"].to_numpy() >> 8 * (DIGITS - digits)
        matches_previous = np.ones(len(prefixes) + 1, dtype=bool)
        matches_previous[1:-1] = prefixes[1:] == prefixes[:-1]
        yield batch.filter(matches_previous[1:] | matches_previous[:-1])
