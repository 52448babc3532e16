"""Jaccard similarity self-join over word shingles, and near-duplicate removal built on it.

Documents with identical shingles are collapsed into one set. An `LshForest` generates candidate
groups of sets, which are verified exactly in tiles (pairs of blocks) of bounded size. Each tile
emits per-member link counts and a spanning forest, keeping the row count linear in the group size.

Large groups would need a quadratic number of tiles, so a first pass resolves most of their members.
When link counts are needed, it finds `cores`, in which all sets are pairwise linked. When only
classes are needed, it compares each block with itself and its neighbours. In both cases, only the
remaining sets (the outliers) are then compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_entries,
    map_values,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm.arrays import (
    SLICE_BYTES,
    list_array,
    lengths_to_offsets,
    sequence_indices,
    runs,
)
from pennytrail.llm.components import connected_components
from pennytrail.llm.cores import find_core_links
from pennytrail.llm.frames import (
    broadcast_if_small,
    checkpoint,
    distil,
    document_key,
    apply_text_udf,
    task_count,
    unique_column_name,
    text_or_empty,
)
from pennytrail.llm.lsh_forest import RECALL, LshForest, forest_labels
from pennytrail.llm.shingles import pairwise_intersection_sizes, shingle_sets

# Groups with more blocks than this are considered large and verified in two passes.
LARGE_GROUP_BLOCKS = 4

_LINK_COUNTS_SCHEMA = "set_id bigint, root bigint, links bigint"


class _Tile(NamedTuple):
    """A tile's set ids, rows per set, and similarity matrix (0 where it reports no link)."""

    ids: np.ndarray
    copies: np.ndarray
    links: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links rows whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are `shingle_words` words long; see `shingle_sets` for tokenisation. Short texts match
    only equal texts, and all null and blank texts match each other. There are no false positives,
    and a pair at the threshold is found with probability `recall`. Candidate groups are verified
    in blocks of about `block_sets` sets or `block_bytes` of text. Texts are never truncated, and
    empty input produces an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = RECALL
    block_sets: int = 512
    block_bytes: int = 2 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` and `n_links` (number of other rows linked to it).

        A class is a connected component, identified by its smallest non-null id. Duplicate rows
        are linked like any other identical texts.
        """
        result = distil(docs.sparkSession, "classes", lambda: self._classify(docs))
        return result.select(
            "document.doc_id", col("first.doc_id").alias("class_id"), "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each class, unchanged. Ties break arbitrarily."""
        key = unique_column_name(docs, "document")

        def flag_linked_docs() -> DataFrame:
            is_canonical = col("document") == col("first")
            linked = self._classify(docs, every_link=False).where(col("n_links") > 0)
            return linked.select(
                col("document").alias(key), is_canonical.alias("stays")
            ).distinct()

        keep_flags = distil(docs.sparkSession, "linked", flag_linked_docs)
        join_condition = document_key() == col(key)
        unlinked = docs.join(
            broadcast_if_small(keep_flags.select(key)), join_condition, "anti"
        )
        canonical = docs.join(
            broadcast_if_small(keep_flags.where("stays").select(key)),
            join_condition,
            "semi",
        )
        return unlinked.union(
            canonical.withColumn(key, document_key()).dropDuplicates([key]).drop(key)
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for each linked pair of distinct sets.

        Each set is identified by its smallest `doc_id`. The number of pairs is quadratic in the
        size of a near-duplicate group, so prefer `classes` for whole corpora.
        """

        def find_pairs() -> DataFrame:
            sets = self._distinct_sets(self._sign(docs))
            tiles = _build_group_tiles(_build_blocks(docs, *self._groups(sets)))
            links = self._verify(
                tiles, _list_links, "a bigint, b bigint, similarity double"
            )
            for side in "ab":
                doc_ids = sets.select("set_id", "first.doc_id").toDF(side, f"{side}_id")
                links = links.join(doc_ids, side)
            ids = sort_array(array("a_id", "b_id"))
            return links.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
            )

        return distil(docs.sparkSession, "pairs", find_pairs)

    @property
    def _forest(self) -> LshForest:
        return LshForest(self.threshold, self.recall)

    def _classify(self, docs: DataFrame, every_link: bool = True) -> DataFrame:
        """Return each row's `document` key, its class's canonical key (`first`) and `n_links`.

        If `every_link` is false, `n_links` is only guaranteed to be positive for linked rows.
        """
        signatures = self._sign(docs)
        sets = self._distinct_sets(signatures)
        link_counts = self._tallies(docs, *self._groups(sets), every_link)
        totals = link_counts.groupBy("set_id").agg(F.sum("links").alias("links"))
        sets = sets.join(totals, "set_id", "left").join(
            _find_component_roots(link_counts), "set_id", "left"
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        sets = sets.withColumns(
            {"root": coalesce("root", "set_id"), "n_links": n_links}
        )
        sets = checkpoint(
            sets.select("fingerprint", "first", "root", "n_links"), "rooted"
        )
        canonical_keys = sets.groupBy("root").agg(_min_document_key("first"))
        sets = skew_aware_join(sets.drop("first"), canonical_keys, ["root"], "inner")
        return skew_aware_join(
            signatures.select("document", "fingerprint"), sets, ["fingerprint"], "inner"
        )

    def _tallies(
        self,
        docs: DataFrame,
        members: DataFrame,
        block_counts: DataFrame,
        every_link: bool,
    ) -> DataFrame:
        """Return partial `links` counts per `set_id`, each with a `root` in the same component."""

        def count_tile_links(tiles: DataFrame) -> DataFrame:
            return checkpoint(
                self._verify(tiles, _count_links, _LINK_COUNTS_SCHEMA), "tallies"
            )

        large_groups = block_counts.where(_is_large_group())
        if large_groups.isEmpty():
            return count_tile_links(
                _build_group_tiles(_build_blocks(docs, members, block_counts))
            )
        if every_link:
            cores = distil(
                docs.sparkSession,
                "cores",
                lambda: self._cores(docs, members, large_groups),
            )
            roots = cores.drop("links")
            core = coalesce("root", "core")
            members = (
                members.join(roots, "set_id", "left")
                .withColumn("core", core)
                .drop("root")
            )
            small_group_blocks = _build_blocks(docs, members, block_counts).where(
                ~_is_large_group()
            )
            first_pass = cores.union(
                count_tile_links(_build_group_tiles(small_group_blocks))
            )
        else:
            first_pass = count_tile_links(
                _build_group_tiles(
                    _build_blocks(docs, members, block_counts), chained=True
                )
            )
            roots = _find_component_roots(first_pass)
        return first_pass.union(
            count_tile_links(_build_outlier_tiles(docs, members, large_groups, roots))
        )

    def _cores(
        self, docs: DataFrame, members: DataFrame, large_groups: DataFrame
    ) -> DataFrame:
        """Run `find_core_links` on the large groups, assigning each set to its largest group."""
        set_cols = ("set_id", "copies", "document")
        largest_group = F.max(struct("blocks", "leader"))
        assigned = skew_aware_join(
            _explode_leaders(members), large_groups, ["leader"], "inner"
        )
        assigned = (
            assigned.groupBy(*set_cols)
            .agg(largest_group.alias("home"))
            .select(*set_cols, "home.*")
        )
        assigned = checkpoint(_assign_blocks(assigned), "crowd")
        with_texts = partial(_join_texts, docs=docs)
        return find_core_links(assigned, with_texts, self.shingle_words, self.threshold)

    def _sign(self, docs: DataFrame) -> DataFrame:
        """Compute each row's `document` key, byte size, set `fingerprint` and LSH `labels`."""
        n_trees = self._forest.trees
        width = self.shingle_words

        def compute_signatures(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, width)
            labels = list_array(
                forest_labels(sets, n_trees).ravel(), n_trees * np.arange(len(sets) + 1)
            )
            fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            return pa.StructArray.from_arrays(
                [fingerprints, labels], ["fingerprint", "labels"]
            )

        signatures = docs.select(
            document_key().alias("document"),
            octet_length(text_or_empty()).alias("bytes"),
            apply_text_udf(
                compute_signatures, "fingerprint binary, labels array<bigint>", "text"
            ).alias("set"),
        )
        return checkpoint(signatures.select("document", "bytes", "set.*"), "signed")

    def _distinct_sets(self, signatures: DataFrame) -> DataFrame:
        sets = signatures.groupBy("fingerprint", "labels").agg(
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            _min_document_key("document"),
        )
        return checkpoint(
            sets.withColumn("set_id", monotonically_increasing_id()), "sets"
        )

    def _verify(
        self, tiles: DataFrame, output_fn: Callable[[_Tile], dict], schema: str
    ) -> DataFrame:
        """Apply `output_fn` to each verified tile. A link outside a core is in exactly one tile."""
        n_trees = self._forest.trees
        width = self.shingle_words
        threshold = self.threshold

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in runs(batch["bytes"].to_numpy(), SLICE_BYTES):
                    results = list(
                        map(
                            output_fn,
                            _verify_tiles(batch[chunk], n_trees, width, threshold),
                        )
                    )
                    yield pa.record_batch(
                        {
                            name: np.concatenate([tile[name] for tile in results])
                            for name in results[0]
                        }
                    )

        return tiles.mapInArrow(verify_batches, schema)

    def _groups(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sets that have candidates, and block counts of multi-block groups by `leader`.

        Each set's `core` is initialised to its own id.
        """

        def find_candidates() -> DataFrame:
            metadata = sets.select(
                "set_id", "copies", "bytes", col("first").alias("document")
            )
            return self._forest.neighbourhoods(sets).join(metadata, "set_id")

        members = distil(sets.sparkSession, "candidates", find_candidates)
        n_blocks = greatest(
            count("*") / self.block_sets, F.sum("bytes") / self.block_bytes
        )
        block_counts = _explode_leaders(members).groupBy("leader")
        block_counts = block_counts.agg(
            least(ceil(n_blocks), count("*")).alias("blocks")
        ).where("blocks > 1")
        block_counts = broadcast_if_small(checkpoint(block_counts, "large-groups"))
        return members.withColumn("core", col("set_id")), block_counts


def _is_large_group() -> Column:
    return col("blocks") > LARGE_GROUP_BLOCKS


def _assign_blocks(members: DataFrame) -> DataFrame:
    return members.withColumn("block", pmod(xxhash64("set_id"), "blocks"))


def _build_blocks(
    docs: DataFrame, members: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Return one row per set and `leader`, with its text and hash-assigned `block` in the group."""
    exploded = skew_aware_join(
        _explode_leaders(_join_texts(members, docs)), block_counts, ["leader"], "left"
    )
    return _assign_blocks(exploded.fillna(1, ["blocks"]))


def _build_group_tiles(block_members: DataFrame, chained: bool = False) -> DataFrame:
    """Build a tile for each pair of blocks in a group, including each block with itself.

    If `chained`, large groups only pair blocks that are at most one apart.
    """
    n_blocks, block = col("blocks"), col("block")
    max_offset = when(_is_large_group() & chained, 1).otherwise(n_blocks)
    return _build_tiles(
        block_members,
        greatest(block - max_offset, lit(0)),
        least(block + max_offset, n_blocks - 1),
    )


def _build_outlier_tiles(
    docs: DataFrame, members: DataFrame, large_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build tiles that compare each large group's outliers with all of its members.

    An outlier is a set whose root differs from the most common root in the group.
    """
    with_roots = members.join(roots, "set_id", "left").withColumn(
        "root", coalesce("root", "set_id")
    )
    group_members = checkpoint(
        skew_aware_join(
            _explode_leaders(with_roots), large_groups, ["leader"], "inner"
        ),
        "crowd",
    )
    main_fraction = F.max("count") / F.sum("count")
    root_counts = (
        group_members.groupBy("leader", "blocks", "root")
        .count()
        .groupBy("leader", "blocks")
    )
    splits = root_counts.agg(
        max_by("root", "count").alias("main"),
        ceil(col("blocks") * main_fraction).alias("mains"),
        ceil(col("blocks") * (1 - main_fraction)).alias("strays"),
    )
    splits = checkpoint(splits.where("strays > 0").drop("blocks"), "split-groups")
    group_members = checkpoint(
        skew_aware_join(group_members, splits, ["leader"], "inner"), "crowd"
    )
    is_outlier = col("root") != col("main")
    set_hash = xxhash64("set_id")
    outlier_blocks = col("strays")
    block = when(is_outlier, pmod(set_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(set_hash, "mains")
    )
    last_block = outlier_blocks - 1 + when(is_outlier, col("mains")).otherwise(0)
    return _build_tiles(
        _join_texts(group_members, docs).withColumn("block", block), lit(0), last_block
    )


def _build_tiles(
    block_members: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Return one row per tile, collecting the `members` of a `leader`'s `low` and `high` blocks.

    Each set's `block` is paired with every block from `first_block` to `last_block`, inclusive.
    """
    member = struct("set_id", "copies", "block", "core", map_entries("leaders"), "text")
    tile_keys = ("leader", "low", "high")
    return (
        block_members.withColumn("other", explode(sequence(first_block, last_block)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(task_count(block_members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list(member).alias("members"), F.sum("bytes").alias("bytes"))
    )


def _explode_leaders(members: DataFrame) -> DataFrame:
    return members.withColumn("leader", explode(array_distinct(map_values("leaders"))))


def _join_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    texts = texts.join(
        broadcast_if_small(members.select("document")), "document", "semi"
    )
    return texts.distinct().join(members, "document")


def _find_component_roots(link_counts: DataFrame) -> DataFrame:
    return connected_components(link_counts.select("set_id", "root")).toDF(
        "set_id", "root"
    )


def _min_document_key(key: str) -> Column:
    """Aggregate to the document key with the smallest id, ordering null ids last."""
    return F.min(struct(isnull(f"{key}.doc_id"), key))[key].alias("first")


def _verify_tiles(
    tiles: pa.RecordBatch, n_trees: int, width: int, threshold: float
) -> Iterator[_Tile]:
    *numeric_cols, entries, texts = tiles["members"].flatten().flatten()
    ids, copies, blocks, cores = (column.to_numpy() for column in numeric_cols)
    tree, leader = entries.flatten().flatten()
    leaders = np.full((len(ids), n_trees), -1)
    leaders[
        sequence_indices(pc.list_value_length(entries).to_numpy()), tree.to_numpy()
    ] = leader.to_numpy()
    sets = shingle_sets(texts, width)
    offsets = lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
    for i, tile in enumerate(tiles.select(["leader", "low", "high"]).to_pylist()):
        rows = slice(offsets[i], offsets[i + 1])
        intersections = pairwise_intersection_sizes(sets[rows])
        sizes = np.array(list(map(len, sets[rows])))
        similarity = intersections / (sizes + sizes[:, None] - intersections)
        order_key = ids[rows] if tile["low"] == tile["high"] else blocks[rows]
        is_candidate = (order_key[:, None] < order_key) & (
            cores[rows, None] != cores[rows]
        )
        a, b = np.nonzero((similarity >= threshold) & is_candidate)
        belongs_to_tile = _first_common_leader(leaders[rows], a, b) == tile["leader"]
        a = a[belongs_to_tile]
        b = b[belongs_to_tile]
        links = np.zeros_like(similarity)
        links[a, b] = links[b, a] = similarity[a, b]
        yield _Tile(ids[rows], copies[rows], links)


def _first_common_leader(
    leaders: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each row pair's leader in the first tree where they share one, or -1 if none."""
    common_leaders = np.full(len(a), -1)
    pending = np.arange(len(a))
    for tree in leaders.T:
        left_leaders = tree[a[pending]]
        common_leaders[pending] = np.where(
            left_leaders == tree[b[pending]], left_leaders, -1
        )
        pending = pending[common_leaders[pending] < 0]
        if not len(pending):
            break
    return common_leaders


def _count_links(tile: _Tile) -> dict[str, np.ndarray]:
    """For each linked set, count its linked rows and find the smallest connected id in the tile."""
    is_link = tile.links > 0
    roots, previous = tile.ids, None
    while not np.array_equal(roots, previous):
        previous = roots
        roots = np.where(is_link, roots, roots[:, None]).min(axis=1)
    counts = is_link @ tile.copies
    return {
        "set_id": tile.ids[counts > 0],
        "root": roots[counts > 0],
        "links": counts[counts > 0],
    }


def _list_links(tile: _Tile) -> dict[str, np.ndarray]:
    a, b = np.nonzero(np.triu(tile.links))
    return {"a": tile.ids[a], "b": tile.ids[b], "similarity": tile.links[a, b]}
