"""Operations on feature vectors and centroids, stored as arrays to compare them without a shuffle.

Spark interprets lambda functions, which is many times slower than generated code. Functions that
run once per expense therefore take column names and unroll their loops for typical array lengths.
Longer arrays fall back to an equivalent lambda.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

# Models have up to five features and five clusters unless a caller asks for more.
_UNROLL_LIMIT = 5


def is_complete(features: Sequence[str]) -> Column:
    """Check whether a row has a finite value for every feature."""
    all_finite_sql = " AND ".join(f"abs(`{name}`) < double('inf')" for name in features)
    return expr(f"coalesce({all_finite_sql}, false)")


def select_elements(values: Column, indices: Column) -> Column:
    """Select the elements of `values` at the zero-based `indices`."""
    return transform(indices, lambda index: get(values, index))


def select_column_values(columns: Sequence[str], indices_col: str) -> Column:
    """Select the values of `columns` at the zero-based indices in the array `indices_col`."""
    cases = " ".join(
        f"WHEN {index} THEN `{name}`" for index, name in enumerate(columns)
    )
    return expr(_transform_sql(indices_col, lambda index: f"CASE {index} {cases} END"))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors, or null if their lengths differ."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def centroid_distances(
    vector_col: str, centroids_col: str, scale_col: str | None = None
) -> Column:
    """Compute the distance from a vector with no nulls to each centroid of the same length.

    `scale_col` names an array of scale factors applied to the per-feature differences.
    """

    def distance_sql(centroid: str) -> str:
        def squared_diff_sql(value: str, index: str) -> str:
            factor = f" * get({scale_col}, {index})" if scale_col else ""
            return f"pow(({value} - get({centroid}, {index})){factor}, 2D)"

        return f"sqrt({_sum(vector_col, squared_diff_sql)})"

    return expr(_transform_sql(centroids_col, distance_sql))


def nearest(distances: Column) -> Column:
    """Return the index of the nearest cluster, breaking ties by lowest index."""
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def assign_cluster(
    features: Sequence[str], centroids: str, scale: str, max_k: int
) -> Column:
    """Assign a row to the nearest of up to `max_k` centroids; null if its features are incomplete.

    Equivalent to applying `nearest` to `centroid_distances`, but takes separate feature columns.
    With no lambda fallback, it is compiled with adjacent operators by whole-stage codegen, so the
    centroids are never copied into each row.
    """

    def distance_sql(cluster: int) -> str:
        squared_diffs = (
            f"pow((`{name}` - get(get({centroids}, {cluster}), {axis})) * get({scale}, {axis}), 2D)"
            for axis, name in enumerate(features)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    # Referencing a distance twice makes codegen extract it into a method small enough for the JIT.
    distances = ", ".join(map(distance_sql, range(max(max_k, 2))))
    position = expr(f"int(array_position(array({distances}), least({distances})))")
    return position - when(is_complete(features), 1)


def rank_clusters(distances: Column) -> Column:
    """Return (distance, cluster) pairs sorted by ascending distance, then cluster index."""
    return sort_array(
        transform(
            distances, lambda d, i: struct(d.alias("distance"), i.alias("cluster"))
        )
    )


def population_zscore(value: str, values: str) -> Column:
    """Return the population z-score of `value`, an element of `values`; 0 if all are equal."""
    # Centering on the value itself avoids precision loss when the values are close together.
    sum_diff = _sum(values, lambda other, _: f"{value} - {other}")
    sum_sq = _sum(values, lambda other, _: f"pow({value} - {other}, 2D)")
    zscore = f"try_divide({sum_diff}, sqrt(array_size({values}) * {sum_sq} - pow({sum_diff}, 2D)))"
    return expr(f"IF({value} IS NULL, NULL, coalesce({zscore}, 0D))")


def collect_sorted(*fields: Column | str) -> Column:
    """Aggregate a small group into an array of structs, sorted by `fields` in order."""
    return sort_array(collect_list(struct(*fields)))


def _transform_sql(array: str, func: Callable[[str], str]) -> str:
    """Build SQL that applies `func(element)` to every array element."""
    elements = ", ".join(
        func(f"get({array}, {index})") for index in range(_UNROLL_LIMIT)
    )
    unrolled = f"slice(array({elements}), 1, array_size({array}))"
    fallback = f"transform({array}, _e -> {func('_e')})"
    return f"IF(array_size({array}) <= {_UNROLL_LIMIT}, {unrolled}, {fallback})"


def _sum(array: str, func: Callable[[str, str], str]) -> str:
    """Build SQL that sums `func(element, index)` over an array from left to right."""
    terms = (
        func(f"get({array}, {index})", str(index)) for index in range(_UNROLL_LIMIT)
    )
    unrolled = " + ".join(f"coalesce({term}, 0D)" for term in terms)
    fallback = f"aggregate(transform({array}, (_x, _i) -> {func('_x', '_i')}), 0D, (_a, _b) -> _a + _b)"
    return f"IF(array_size({array}) <= {_UNROLL_LIMIT}, {unrolled}, {fallback})"
