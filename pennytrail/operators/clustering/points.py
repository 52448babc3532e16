"""Convert ledger rows to points: one array per regular ledger, or a table for oversized ledgers.

Points and centres stay in their original units. Standardization is applied through `scale`, a
per-feature factor, so results need no inverse transform.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)

from pennytrail.functions.relational import named, skew_aware_join, spread
from pennytrail.functions.vectors import is_complete
from pennytrail.operators.features import is_non_constant
from pennytrail.operators.ledgers import Ledgers
from pennytrail.sources.scratch import materialize


@dataclass(frozen=True)
class FeatureSpace:
    """Configuration for converting ledger rows to points.

    The scale is computed from all complete rows; those with a non-null `label` become points.
    `carry` lists columns that are constant within a ledger and pass through with its statistics.
    `n_regular` should match `Ledgers.n_regular`, so that `gather` preserves the partitioning.
    """

    keys: Sequence[str]
    features: Sequence[str]
    standardize: bool = True
    label: Column | int = 0
    carry: Sequence[str] = ()
    n_regular: int = 0

    def gather(self, df: DataFrame, *extra_aggregates: Column) -> DataFrame:
        """Aggregate each regular ledger to `n_rows`, `scale`, `points` and any extra aggregates.

        `points` is a flat array holding each point's features followed by its label.
        """
        point = array(*self.features, "_label").cast("array<double>")
        points = flatten(collect_list(when(isnotnull("_label"), point))).alias("points")
        df = self._labelled(spread(df, self.keys, self.n_regular))
        return df.groupBy(*self.keys, *self.carry).agg(
            *self._figures(), points, *extra_aggregates
        )

    def scatter(self, df: DataFrame) -> DistributedPoints:
        """Build points from the materialized rows of oversized ledgers, without repartitioning."""
        df, width = self._labelled(df), len(self.features)
        means = array(*(_stabilize_sum(avg(value)) for value in self._values())).alias(
            "mean"
        )
        stats = df.groupBy(*self.keys, *self.carry).agg(*self._figures(), means)
        stats_with_id = stats.withColumn("ledger", monotonically_increasing_id())
        ledgers = materialize(stats_with_id, "scales")
        feature_cols = named(
            {f"x{i}": col(f).cast("double") for i, f in enumerate(self.features)}
        )
        points = df.where(isnotnull("_label")).select(
            *self.keys, "_label", *feature_cols
        )
        points = (
            Ledgers.scattered(points, self.keys)
            .lookup(ledgers)
            .rows.selectExpr(
                "ledger",
                "_label AS label",
                *expand_per_feature("x{0}", width),
                *expand_per_feature("nvl(x{0} * scale[{0}], 0D) AS z{0}", width),
                *expand_per_feature(
                    "nanvl((x{0} - mean[{0}]) * scale[{0}], 0D) AS offset{0}", width
                ),
            )
        )
        return DistributedPoints(ledgers, points, width)

    def _labelled(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_is_complete", is_complete(self.features))
        return df.withColumn(
            "_label", when(col("_is_complete"), self.label).cast("int")
        )

    def _values(self) -> list[Column]:
        return [
            when(col("_is_complete"), col(name).cast("double"))
            for name in self.features
        ]

    def _figures(self) -> list[Column]:
        def compute_scale(value: Column) -> Column:
            inverse_stddev = _stabilize_sum(try_divide(lit(1), stddev_pop(value)))
            factor = nanvl(inverse_stddev, lit(0.0)) if self.standardize else 1.0
            return coalesce(
                when(is_non_constant(F.min(value), F.max(value)), factor), lit(0.0)
            )

        return named(
            {
                "n_rows": count("_label"),
                "scale": array(*map(compute_scale, self._values())),
            }
        )


@dataclass(frozen=True)
class DistributedPoints:
    """The points of oversized ledgers, as two tables joined on the surrogate key `ledger`.

    `ledgers` holds each ledger's keys, `n_rows` and `scale`. `table` holds each point's `label`
    and, per feature, the raw value `x<i>`, the scaled value `z<i>`, and the scaled `offset<i>`
    from the ledger mean.
    """

    ledgers: DataFrame
    table: DataFrame
    width: int

    def assigned(
        self, runs: DataFrame, max_centres: int, tie_tolerance: float = 0.0
    ) -> DataFrame:
        """Return one row per point and run of its ledger, with the nearest cluster as `label`.

        `runs` has `ledger`, `k`, `start`, `scale` and `centres`. Ties within `tie_tolerance` go to
        the lowest cluster index, and `square` holds the minimum squared distance. Centres are
        expanded into scalar columns so that the whole assignment runs as generated code.
        """
        clusters = range(max_centres)
        centre_exprs = (
            f"nvl(get(centres, {i})[{axis}] * scale[{axis}], double('inf')) AS c{i}_{axis}"
            for i in clusters
            for axis in range(self.width)
        )
        distance_exprs = (
            f"{_squared_distance_sql(f'c{i}_', self.width)} AS square{i}"
            for i in clusters
        )
        distance_cols = ", ".join(f"square{i}" for i in clusters)
        threshold = (
            f"pow(sqrt(square) + {tie_tolerance}D, 2)" if tie_tolerance else "square"
        )
        when_clauses = " ".join(
            f"WHEN square{i} <= {threshold} THEN {i}" for i in clusters
        )
        runs = runs.selectExpr("ledger", "k", "start", *centre_exprs)
        # A numeric join key allows an array lookup; a struct must be built and hashed per point.
        return (
            skew_aware_join(
                self.table, runs, ["ledger"], "inner", bitwise_not("ledger")
            )
            .selectExpr(*self.table.columns, "k", "start", *distance_exprs)
            .selectExpr("*", f"least({distance_cols}, double('inf')) AS square")
            .withColumn("label", expr(f"CASE {when_clauses} ELSE 0 END"))
        )


def expand_per_feature(template: str, width: int) -> list[str]:
    """Format a column name or SQL expression template once per feature index."""
    return [template.format(axis) for axis in range(width)]


def _squared_distance_sql(prefix: str, width: int) -> str:
    """Build SQL for the squared distance from a scaled point to the columns `<prefix><i>`."""
    return " + ".join(
        f"(z{i} - {prefix}{i}) * (z{i} - {prefix}{i})" for i in range(width)
    )


def _stabilize_sum(total: Column) -> Column:
    """Round off the low-order bits, which depend on summation order, so reruns are reproducible."""
    return format_string("%.10e", total).try_cast("double")
