"""Running totals and percentiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from pennytrail.sources.scratch import materialize

# Percentiles to compute: column name -> fractions between 0 and 1.
Fractions = Mapping[str, Sequence[float]]

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
KLL_SIZE = 8192
MERGE_BUCKETS = 256


def percentile_column(column: str) -> str:
    """Return the name of the array column that holds the percentiles of `column`."""
    return f"{column}_percentiles"


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` within each group, and the group's `total`.

    Rows are split into range partitions of similar size. Each is summed independently and offset
    by the preceding partitions' totals, so no task holds more than one range of a group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": struct(lit(0), *keys), "_range": spark_partition_id()}
        ),
        "ranges",
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_sum"))
        .select(
            "_group",
            "_range",
            (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumn("running", col("_before") + F.sum(weight).over(cumulative_window))
        .drop("_group", "_range", "_before")
    )


def exact_percentile_aggregates(fractions: Fractions) -> dict[str, Column]:
    """Build exact, interpolated percentile aggregates, treating nulls as 0.

    A single task holds all of a group's distinct values.
    """
    return {
        percentile_column(column): expr(
            f"percentile({_null_to_zero_sql(column)}, {_array_literal_sql(probs)})"
        )
        for column, probs in fractions.items()
    }


def estimated_percentile_aggregates(fractions: Fractions) -> dict[str, Column]:
    """Build percentile aggregates from fixed-size, mergeable sketches, treating nulls as 0."""
    return {
        percentile_column(column): expr(
            f"percentile_approx({_null_to_zero_sql(column)}, {_array_literal_sql(probs)}, {SKETCH_ACCURACY})"
        )
        for column, probs in fractions.items()
    }


def sketched_percentiles(
    rows: DataFrame, keys: Sequence[str], fractions: Fractions
) -> DataFrame:
    """Return `n_rows` and KLL sketch percentiles per group, treating nulls as 0.

    A group may span all tasks. Partial sketches are first merged into `MERGE_BUCKETS` buckets,
    so no single task has to merge them all.
    """
    sketches = (
        kll_sketch_agg_double(expr(_null_to_zero_sql(c)), KLL_SIZE).alias(c)
        for c in fractions
    )
    buckets = rows.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )

    def estimate_percentiles(column: str) -> Column:
        merged = kll_merge_agg_double(column, KLL_SIZE)
        probs = expr(_array_literal_sql(fractions[column]))
        return kll_sketch_get_quantile_double(merged, probs).alias(
            percentile_column(column)
        )

    groups = buckets.agg(count("*").alias("n_rows"), *sketches).groupBy(*keys)
    return groups.agg(
        F.sum("n_rows").alias("n_rows"), *map(estimate_percentiles, fractions)
    )


def distributed_percentiles(
    rows: DataFrame, keys: Sequence[str], fractions: Fractions
) -> DataFrame:
    """Compute the same per-group values as `exact_percentile_aggregates` for groups of any size.

    Rows are pre-aggregated into value counts before the shuffle. The cumulative counts then
    identify the two values to interpolate between for each percentile.
    """
    values = expr(f"array({', '.join(map(_null_to_zero_sql, fractions))})")
    value_counts = (
        rows.select(*keys, posexplode(values).alias("_column", "_value"))
        .groupBy(*keys, "_column", "_value")
        .count()
    )
    ranks = with_running_total(
        value_counts, [*keys, "_column"], ["_value"], col("count")
    )

    def compute_percentile(index: int, fraction: float) -> Column:
        position = f"(total - 1) * {fraction!r}D"
        lower, upper = (
            f"max(IF(_column = {index} AND running - count <= {func}({position}), _value, NULL))"
            for func in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1D)")

    return ranks.groupBy(*keys).agg(
        *(
            array(*(compute_percentile(index, p) for p in probs)).alias(
                percentile_column(name)
            )
            for index, (name, probs) in enumerate(fractions.items())
        )
    )


def _null_to_zero_sql(column: str) -> str:
    return f"coalesce(double(`{column}`), 0D)"


def _array_literal_sql(fractions: Sequence[float]) -> str:
    return f"array({', '.join(f'{fraction!r}D' for fraction in fractions)})"
