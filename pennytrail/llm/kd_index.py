"""Exact top-k inner product search over integer vectors, using one KD-tree per shard.

Median splits partition the space into regions, and oversized regions are hash-partitioned, so
shards are compact and bounded in size. Each query first searches the shard whose bounding box gives
the highest upper bound. Its k-th score there becomes its pruning threshold (`floor`): the query is
routed only to shards whose bound reaches that threshold, which also prunes their trees from the root.

Pruning is effective on low-dimensional or clustered vectors. On high-dimensional, uniformly spread
vectors, the search approaches a blocked matrix multiplication. The result is exact either way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    try_add,
    try_multiply,
    when,
    xxhash64,
)

from pennytrail.llm import kd_tree
from pennytrail.llm.arrays import padded_matrix
from pennytrail.llm.frames import (
    broadcast_if_small,
    checkpoint,
    distil,
    hash_sample,
    task_count,
)
from pennytrail.sources.scratch import release

# Region limit and sample size per region for choosing splits. Neither affects search results.
MOST_REGIONS, SAMPLED_PER_REGION = 1024, 16

_QUERY_BATCH_SIZE = 2048
_RESULT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantise_vectors(df: DataFrame, steps: int = 64) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed as `floor(steps * embedding)`.

    Drops rows with a null id, a null embedding, or any null or non-finite component. Components
    are clamped to the range of a long. Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return df.where(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("bigint"),
        transform(embedding, lambda x: floor(steps * x)).alias("vector"),
    )


@dataclass(frozen=True)
class KDIndex:
    """A sharded KD-tree index: checkpointed `nodes` by `shard`, shard count and vector `width`."""

    nodes: DataFrame
    shards: int
    width: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 16384, leaf_rows: int = 256
    ) -> KDIndex:
        """Index the output of `quantise_vectors`, including duplicate rows and zero vectors.

        Each shard holds up to about `shard_rows` rows. Shorter and empty vectors are zero-padded.
        Empty input produces an empty index.
        """
        if shard_rows < 1 or leaf_rows < 2:
            raise ValueError("A shard needs a row, and a leaf two")
        with_row_ids = vectors.select(
            "vec_id", "vector", monotonically_increasing_id().alias("row")
        )
        checkpointed = checkpoint(with_row_ids, "vectors")
        n_rows, width = checkpointed.agg(count("*"), F.max(size("vector"))).first()
        width = width or 1
        with_regions = checkpointed.withColumn(
            "region",
            _assign_region(checkpointed, width, math.ceil(n_rows / shard_rows)),
        )
        sizes = dict(with_regions.groupBy("region").count().collect())
        shard_counts = [
            math.ceil(sizes.get(region, 0) / shard_rows)
            for region in range(max(sizes, default=0) + 1)
        ]
        first_shard, n_shards = (
            _long_array_literal(values)[col("region")]
            for values in ([0, *accumulate(shard_counts)], shard_counts)
        )

        def build_tree(shard_key: tuple, rows: pa.Table) -> pa.Table:
            points = padded_matrix(rows["vector"], width)
            nodes = kd_tree.build(rows["vec_id"].to_numpy(), points, leaf_rows)
            return nodes.append_column("shard", pa.repeat(shard_key[0], len(nodes)))

        nodes = checkpoint(
            with_regions.withColumn(
                "shard", first_shard + pmod(xxhash64("row"), n_shards)
            )
            .repartition(task_count(vectors.sparkSession), "shard")
            .groupBy("shard")
            .applyInArrow(build_tree, f"{kd_tree.NODE_SCHEMA}, shard bigint"),
            "trees",
        )
        release(checkpointed)
        return cls(nodes, sum(shard_counts), width)

    def search(
        self, queries: DataFrame, k: int = 20, block_rows: int = 16384
    ) -> DataFrame:
        """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id` and `score`.

        A query never matches its own id, and returns all other rows if there are fewer than `k`.
        Ties are broken by id. Duplicate indexed rows are ranked separately, and queries with the
        same id share one ranking. Scores are clamped to the range of a long. The result is empty
        if there are no queries or vectors. Each shard is searched in blocks of about `block_rows`
        queries.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def rank_candidates() -> DataFrame:
            window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
            rank = row_number().over(window).alias("rank")
            candidates = self._candidates(queries, k, block_rows)
            return candidates.select("query_id", rank, "vec_id", "score").where(
                col("rank") <= k
            )

        return distil(queries.sparkSession, "neighbours", rank_candidates)

    def _candidates(self, queries: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Return each query's top `k` candidates from every shard that cannot be pruned."""
        query_key = monotonically_increasing_id().alias("query")
        keyed_queries = queries.select(
            query_key, col("vec_id").alias("query_id"), "vector"
        )
        keyed_queries = checkpoint(keyed_queries, "asked")
        boxes = self.nodes.where(col("node") == 0).select("shard", "low", "high")
        boxes = broadcast_if_small(boxes, 16 * self.width)

        def with_bounds(df: DataFrame) -> DataFrame:
            shards = explode(sequence(lit(0), lit(self.shards - 1).cast("bigint")))
            query_shards = df.withColumn("shard", shards).join(boxes, "shard")
            return query_shards.withColumn("bound", _score_upper_bound())

        best_shards = (
            with_bounds(keyed_queries)
            .groupBy("query")
            .agg(max_by("shard", "bound").alias("home"))
        )
        keyed_queries = checkpoint(keyed_queries.join(best_shards, "query"), "homes")
        initial_visits = keyed_queries.withColumns(
            {"shard": col("home"), "floor": lit(kd_tree.LOWEST)}
        )
        first_pass = checkpoint(self._visit(initial_visits, k, block_rows), "found")
        kth_score = when(count("*") == k, F.min("score"))
        thresholds = first_pass.groupBy("query").agg(kth_score.alias("floor"))
        with_thresholds = keyed_queries.join(thresholds, "query", "left")
        with_thresholds = with_thresholds.withColumn(
            "floor", coalesce("floor", lit(kd_tree.LOWEST))
        )
        remaining_visits = (
            with_bounds(with_thresholds)
            .where("shard <> home AND bound >= floor")
            .drop("low", "high")
        )
        return first_pass.union(
            self._visit(checkpoint(remaining_visits, "visits"), k, block_rows)
        )

    def _visit(self, visits: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Search each (query, shard) pair, replicating only shards with over `block_rows` queries."""
        tile_keys = ["shard", "block"]
        n_partitions = task_count(visits.sparkSession)
        block_counts = visits.groupBy("shard").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
        block_counts = checkpoint(block_counts, "blocks")
        block = pmod(xxhash64("query"), "blocks")
        query_blocks = visits.join(block_counts, "shard").withColumn("block", block)
        replica_ids = explode(sequence(lit(0), col("blocks") - 1))
        trees = self.nodes.join(block_counts, "shard").withColumn("block", replica_ids)
        query_blocks, trees = (
            df.drop("blocks").repartition(n_partitions, *tile_keys)
            for df in (query_blocks, trees)
        )
        search = partial(_search_tile, width=self.width, k=k)
        cogrouped = query_blocks.groupBy(*tile_keys).cogroup(trees.groupBy(*tile_keys))
        return cogrouped.applyInArrow(
            lambda queries, nodes: search(queries, nodes), _RESULT_SCHEMA
        )


def _search_tile(visits: pa.Table, nodes: pa.Table, width: int, k: int) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    for start in range(0, len(visits), _QUERY_BATCH_SIZE):
        batch = visits.slice(start, _QUERY_BATCH_SIZE)
        query_keys, query_ids, thresholds = (
            batch[c].to_numpy() for c in ("query", "query_id", "floor")
        )
        vectors = padded_matrix(batch["vector"], width)
        query_idx, ids, scores = kd_tree.BestFirstSearch(
            nodes, vectors, query_ids, thresholds, k
        ).run()
        results.append(
            np.stack([query_keys[query_idx], query_ids[query_idx], ids, scores])
        )
    return pa.table(
        list(np.hstack(results)), names=["query", "query_id", "vec_id", "score"]
    )


def _assign_region(vectors: DataFrame, width: int, target_regions: int) -> Column:
    """Map each `vector` to a leaf of a tree fitted on a sample, with about `target_regions` leaves."""
    depth = (min(max(target_regions, 1), MOST_REGIONS) - 1).bit_length()
    if not depth:
        return lit(0)
    sample = hash_sample(
        vectors.select("vector"), SAMPLED_PER_REGION << depth
    ).toArrow()["vector"]
    depth = min(depth, len(sample).bit_length() - 1)
    _, axes, medians = kd_tree.median_splits(padded_matrix(sample, width), depth)

    def descend(node: Column, _: Column) -> Column:
        value = coalesce(
            get("vector", _long_array_literal(axes)[node].cast("int")), lit(0)
        )
        return 2 * node + 1 + (value >= _long_array_literal(medians)[node]).cast("int")

    return aggregate(array_repeat(lit(0), depth), lit(0), descend) - len(axes)


def _score_upper_bound() -> Column:
    """Return the maximum inner product of `vector` over the bounding box from `low` to `high`."""

    def max_product(x: Column, axis: Column) -> Column:
        corner = when(x > 0, get("high", axis)).otherwise(get("low", axis))
        return try_multiply(x, coalesce(corner, lit(0)))

    total = aggregate(transform("vector", max_product), lit(0).cast("bigint"), try_add)
    return coalesce(total, lit(kd_tree.HIGHEST))


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")
