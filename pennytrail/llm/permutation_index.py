"""Maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation of its nearest pivots and added to each pivot's posting
list with that pivot's position. A query scans the posting lists of its own nearest pivots, ranks
vectors by Spearman's footrule distance, and reranks the top candidates by exact inner product.

The index is partitioned into bounded-size segments, each with its own inverted index, so no pivot
can become a hot key. Vectors in a segment have similar norms, so direction dominates their ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    hypot,
    isnotnull,
    lit,
    log,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from pennytrail.llm.arrays import distinct, lengths_to_offsets, ranges
from pennytrail.llm.frames import checkpoint, hash_sample, task_count
from pennytrail.sources.scratch import release

# Maximum ratio between the norms of any two vectors in a segment.
LENGTH_BAND = 1.2

# Number of queries per block that each segment also runs by brute force to estimate recall.
TRIAL_QUERIES = 32

# Each segment is one row of these arrays, stored as binary so Spark does not deserialize them.
_ARRAY_DTYPES = {
    "vectors": "<f8",
    "copies": "<i8",
    "ids": "<i8",
    "list_sizes": "<i8",
    "members": "<i4",
    "positions": "<i2",
}
_SEGMENT_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-norm `pivots`, a permutation `prefix` length and a `segments` DataFrame."""

    pivots: np.ndarray
    prefix: int
    segments: DataFrame

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        pivot_count: int = 2048,
        prefix: int = 96,
        segment_rows: int = 8192,
    ) -> PermutationIndex:
        """Build an index from valid `vec_id` and `embedding` rows; see `filter_valid_vectors`.

        Pivots are a hash-based sample of at most `pivot_count` distinct vectors. Duplicate vectors
        share postings within a segment. Empty input produces an empty index.
        """
        norm_band = rint(log(LENGTH_BAND, aggregate("vector", lit(0.0), hypot)))
        valid_df = checkpoint(
            filter_valid_vectors(vectors_df).withColumn("band", norm_band), "vectors"
        )
        width = valid_df.agg(F.max(size("vector"))).first()[0] or 1
        sample_df = hash_sample(valid_df.select("vector"), pivot_count)
        pivots = _normalize_vectors(
            _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), width)
        )
        prefix = min(prefix, math.ceil(len(pivots) / 2))

        def build_segment(group_key: tuple, table: pa.Table) -> pa.Table:
            inverted_index = _build_inverted_index(table, pivots, prefix)
            return inverted_index.append_column("segment", pa.repeat(group_key[0], 1))

        # Safe to broadcast: the entire double range spans fewer than 8,000 bands.
        bands_df = valid_df.groupBy("band").agg(
            ceil(F.count("*") / segment_rows).alias("parts")
        )
        bands_df = broadcast(
            bands_df.withColumn("end", F.sum("parts").over(Window.orderBy("band")))
        )
        segment_id = (
            col("end") - 1 - pmod(xxhash64("vec_id", "vector"), "parts")
        ).cast("int")
        assigned_df = (
            valid_df.distinct().join(bands_df, "band").withColumn("segment", segment_id)
        )
        segments_df = assigned_df.groupBy("segment").applyInArrow(
            build_segment, f"{_SEGMENT_SCHEMA}, segment int"
        )
        segments_df = checkpoint(segments_df, "segments")
        release(valid_df)
        return cls(pivots, prefix, segments_df)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        amplification: int = 30,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Return the top `k` inner products found per query: `query_id`, `rank`, `vec_id`, `score`.

        Each segment reranks the nearest candidates by footrule distance, including ties at the
        cutoff. It uses at least `amplification * k` candidates, or more if needed to reach the
        target `recall` on a sample of queries evaluated by brute force. With `recall=1`, all
        vectors are reranked and the search is exact.

        Results exclude the query's own id, and ties are broken by id. A query or result id with
        multiple vectors is deduplicated, keeping its highest score. Other columns are ignored.
        Queries are replicated to segments in blocks of about `block_rows`; no segment is copied.
        """
        spark = queries_df.sparkSession
        queries_df = filter_valid_vectors(queries_df).distinct()
        block_count = math.ceil(queries_df.count() / block_rows) or 1
        segment_count = self.segments.count() or 1
        query_blocks_df = (
            queries_df.groupBy(
                pmod(xxhash64("vec_id", "vector"), lit(block_count)).alias("block")
            )
            .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
            .withColumn("lane", explode(sequence(lit(0), lit(segment_count - 1))))
        )
        segments_df = self.segments.withColumnRenamed("segment", "lane")
        joined_df = segments_df.repartitionById(task_count(spark), "lane").join(
            query_blocks_df.repartitionById(task_count(spark), "lane"), "lane"
        )
        search_params = {"k": k, "recall": recall, "fewest": amplification * k}
        probe = partial(_probe, pivots=self.pivots, prefix=self.prefix, **search_params)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            joined_df.mapInArrow(probe, "query_id bigint, vec_id bigint, score double")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `vector` for each valid row.

    Drops rows with a null id and vectors that are null, empty, all zeros, or contain a null or
    non-finite component. Vectors of different dimensions are compared as if zero-padded.
    """
    vectors_df = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above all numbers. With no match, array_contains is null if any element is.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = array_contains("vector", math.nan).isNotNull()
    return vectors_df.where(
        isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, first scaling by the max absolute value to avoid overflow/underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = np.divide(vectors, max_abs, out=np.ones_like(vectors), where=max_abs > 0)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _permutations(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's `prefix` nearest pivots, sorted by distance."""
    permutations = []
    for chunk in np.array_split(_normalize_vectors(vectors), len(vectors) // 1024 + 1):
        distances = -chunk @ pivots.T
        nearest = np.argpartition(distances, prefix - 1)[:, :prefix]
        sort_order = np.take_along_axis(distances, nearest, axis=1).argsort()
        permutations.append(np.take_along_axis(nearest, sort_order, axis=1))
    return np.concatenate(permutations)


def _build_inverted_index(table: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    """Build one segment row with deduplicated vectors, their ids and a posting list per pivot."""
    matrix = _to_matrix(table["vector"].combine_chunks(), pivots.shape[1])
    vectors, inverse, counts = np.unique(
        matrix, axis=0, return_inverse=True, return_counts=True
    )
    ids = table["vec_id"].to_numpy()
    pivot_ids = _permutations(vectors, pivots, prefix).ravel()
    members, positions = np.divmod(pivot_ids.argsort(kind="stable"), prefix)
    list_sizes = np.bincount(pivot_ids, minlength=len(pivots))
    arrays = (
        vectors,
        counts,
        ids[np.lexsort((ids, inverse))],
        list_sizes,
        members,
        positions,
    )
    columns = zip(_ARRAY_DTYPES.items(), arrays, strict=True)
    return pa.table(
        {name: [array.astype(dtype).tobytes()] for (name, dtype), array in columns}
    )


def _probe(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    prefix: int,
    k: int,
    recall: float,
    fewest: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` matches per query for each (segment, query block) pair."""
    for joined_row in (row for batch in batches for row in batch.to_struct_array()):
        segment = _Segment(joined_row, prefix)
        query_ids, queries = joined_row["queries"].values.flatten()
        query_ids, queries = query_ids.to_numpy(), _to_matrix(queries, pivots.shape[1])
        permutations = _permutations(queries, pivots, prefix)
        rerank_depth = max(segment.depth_for(recall, permutations, queries, k), fewest)
        matches = [
            segment.rerank(
                segment.nearest_by_footrule(permutation, rerank_depth),
                query,
                query_id,
                k,
            )
            for query_id, query, permutation in zip(
                query_ids, queries, permutations, strict=True
            )
        ]
        match_ids, match_scores = zip(*matches, strict=True)
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, list(map(len, match_ids))),
                "vec_id": np.concatenate(match_ids),
                "score": np.concatenate(match_scores),
            }
        )


class _Segment:
    """One row of `PermutationIndex.segments`, deserialized for searching."""

    def __init__(self, row: pa.StructScalar, prefix: int) -> None:
        arrays = (
            np.frombuffer(row[name].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )
        vectors, self._copies, self._ids, self._list_sizes, members, positions = arrays
        self._vectors = vectors.reshape(len(self._copies), -1)
        self._has_unique_ids = len(distinct(self._ids)) == len(self._ids)
        self._first_ids, offsets = (
            lengths_to_offsets(self._copies),
            lengths_to_offsets(self._list_sizes)[1:-1],
        )
        self._members = np.split(members, offsets)
        self._leads = np.split(prefix - positions, offsets)

    def depth_for(
        self, recall: float, permutations: np.ndarray, queries: np.ndarray, k: int
    ) -> int:
        """Estimate how many footrule-ranked candidates are needed to reach the target `recall`."""
        if recall >= 1:
            return len(self._vectors)
        depths = []
        for query_idx in np.unique(
            np.linspace(0, len(queries) - 1, TRIAL_QUERIES, dtype=int)
        ):
            distances = self._footrule(permutations[query_idx])
            scores = self._vectors @ queries[query_idx]
            depths += list(
                np.sort(distances).searchsorted(distances[scores.argsort()[-k - 1 :]])
                + 1
            )
        return int(np.quantile(depths, recall, method="higher"))

    def nearest_by_footrule(self, permutation: np.ndarray, count: int) -> np.ndarray:
        """Return indices of the `count` nearest vectors by footrule distance, including ties."""
        distances = self._footrule(permutation)
        cutoff_idx = min(count, len(self._vectors)) - 1
        return np.flatnonzero(
            distances <= np.partition(distances, cutoff_idx)[cutoff_idx]
        )

    def _footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute the footrule distance from each vector's pivot permutation to `permutation`.

        A missing pivot is assigned position `prefix`. Starting from the distance between disjoint
        permutations, each shared pivot subtracts twice the smaller of its two weights, where a
        weight is `prefix - position`.
        """
        prefix = len(permutation)
        pivot_ids = permutation.tolist()
        members = np.concatenate([self._members[pivot_id] for pivot_id in pivot_ids])
        weights = np.concatenate([self._leads[pivot_id] for pivot_id in pivot_ids])
        query_weights = np.repeat(
            np.arange(prefix, 0, -1, weights.dtype), self._list_sizes[permutation]
        )
        overlap = np.bincount(
            members, np.minimum(weights, query_weights), len(self._vectors)
        )
        return prefix * (prefix + 1) - 2 * overlap

    def rerank(
        self, candidates: np.ndarray, query: np.ndarray, query_id: int, k: int
    ) -> tuple:
        """Return the ids and exact scores of the top `k` candidates, excluding `query_id`."""
        scores = np.repeat(
            np.einsum("vd,d->v", self._vectors[candidates], query),
            self._copies[candidates],
        )
        ids = self._ids[ranges(self._first_ids[candidates], self._copies[candidates])]
        if self._has_unique_ids and len(ids) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k - 1)[-k - 1])
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        best_idx_by_id = {}
        for idx in np.lexsort((ids, -scores)):
            if ids[idx] != query_id:
                best_idx_by_id.setdefault(ids[idx], idx)
            if len(best_idx_by_id) == k:
                break
        top_indices = np.fromiter(best_idx_by_id.values(), np.intp)
        return ids[top_indices], scores[top_indices]
