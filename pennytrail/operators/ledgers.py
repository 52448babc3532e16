"""Skew-aware grouping of rows into ledgers, so that no ledger can overload a task.

Most ledgers hold a few dozen rows, while a shared one may hold a third of the table. No single
query plan suits both, so `Ledgers` keeps two DataFrames and uses a different strategy for each:

* *regular* ledgers are shuffled once, by key. Every later count, percentile, lookup and summary
  is a window, join or aggregate on that same partitioning, and needs no further shuffle.
* *oversized* ledgers are never partitioned by key. Their statistics are aggregated map-side into
  small tables and joined back onto the rows in their existing partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when
from pyspark.sql.types import StructType

from pennytrail.functions.relational import named, skew_aware_join, spread
from pennytrail.operators import ranking
from pennytrail.schema import ACCOUNT_KEY, require_columns
from pennytrail.sources.scratch import materialize

TASK_ROWS_SETTING = "spark.pennytrail.taskRows"
DEFAULT_TASK_ROWS = 50_000

LISTED_LEDGERS_SETTING = "spark.pennytrail.listedLedgers"
DEFAULT_LISTED_LEDGERS = 1000

Transform = Callable[[DataFrame], DataFrame]


def task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one ledger that a single task may process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def materialize_account_ids(df: DataFrame) -> DataFrame:
    """Materialize the distinct account keys in `df`.

    Reading or writing a subset of a store's accounts evaluates the account list up to three times.
    Passing `df` itself as that list would trigger a full scan each time.
    """
    return materialize(df.select(*ACCOUNT_KEY).distinct(), "accounts")


@dataclass(frozen=True)
class Ledgers:
    """A table grouped into ledgers identified by the non-null `keys`. Build it with `of`."""

    keys: tuple[str, ...]
    regular: DataFrame | None
    oversized: DataFrame | None = None
    # Identifies the oversized ledgers: an IN predicate if there are few, otherwise a table of keys.
    oversized_keys: Column | DataFrame | None = None
    # Total row count of the regular ledgers at sizing time; determines their partition count.
    n_regular: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ACCOUNT_KEY,
        task_rows: int | None = None,
    ) -> Ledgers:
        """Group `df` by `keys`, after one pass over the key columns to size the ledgers.

        Without keys the whole table is a single ledger.
        """
        require_columns(df, keys)
        if not keys:
            return cls.scattered(df, keys)
        spark = df.sparkSession
        row_limit = task_rows or task_row_limit(spark)
        max_inline_keys = int(
            spark.conf.get(LISTED_LEDGERS_SETTING, str(DEFAULT_LISTED_LEDGERS))
        )
        sizes = df.groupBy(*keys).count()
        exceeds_limit = col("count") > row_limit
        oversized_keys = sizes.where(exceeds_limit).drop("count")
        # The regular ledgers are totalled under a null key, which sorts first.
        totals = sizes.groupBy(when(exceeds_limit, struct(*keys)).alias("_key")).sum(
            "count"
        )
        totals = totals.orderBy("_key").limit(max_inline_keys + 2).collect()
        collected_keys = [key for key, _ in totals if key is not None]
        n_regular = sum(count for key, count in totals if key is None)
        if not collected_keys:
            return cls(tuple(keys), spread(df, keys, n_regular), n_regular=n_regular)
        if len(collected_keys) <= max_inline_keys:
            is_oversized = _matches_any_key(collected_keys, oversized_keys.schema)
            regular = spread(
                df.where(~coalesce(is_oversized, lit(False))), keys, n_regular
            )
            return cls(
                tuple(keys), regular, df.where(is_oversized), is_oversized, n_regular
            )
        oversized_keys = materialize(oversized_keys, "oversized-keys")
        regular = spread(
            skew_aware_join(df, oversized_keys, keys, "anti"), keys, n_regular
        )
        oversized = skew_aware_join(df, oversized_keys, keys, "semi")
        return cls(tuple(keys), regular, oversized, oversized_keys, n_regular)

    @classmethod
    def scattered(cls, df: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> Ledgers:
        """Treat every ledger as oversized, skipping the sizing pass when only aggregating."""
        return cls(tuple(keys), None, df)

    @property
    def parts(self) -> list[DataFrame]:
        """The regular and oversized DataFrames, omitting either if it is None."""
        return [part for part in (self.regular, self.oversized) if part is not None]

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return reduce(DataFrame.unionByName, self.parts)

    def require(self, *names: str) -> None:
        """Raise ValueError if any of the named columns is missing."""
        require_columns(self.parts[0], names)

    def branch(self, regular: Transform, oversized: Transform) -> Ledgers:
        """Apply one transformation to the regular rows and another to the oversized rows."""
        return replace(
            self,
            regular=None if self.regular is None else regular(self.regular),
            oversized=None if self.oversized is None else oversized(self.oversized),
        )

    def transform(self, func: Callable[..., DataFrame], *args, **kwargs) -> Ledgers:
        """Apply a row-wise transformation or per-ledger aggregation to both parts."""

        def apply(df: DataFrame) -> DataFrame:
            return func(df, *args, **kwargs)

        return self.branch(apply, apply)

    def select(self, *columns: Column | str) -> Ledgers:
        """Select the keys and the given columns."""
        return self.transform(lambda df: df.select(*self.keys, *columns))

    def drop(self, *names: str) -> Ledgers:
        """Drop columns."""
        return self.transform(lambda df: df.drop(*names))

    def where(self, condition: Column) -> Ledgers:
        """Filter rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Ledgers:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def aggregate(self, within: Sequence[str], *aggregates: Column) -> Ledgers:
        """Aggregate by the ledger keys and the `within` columns."""
        return self.transform(
            lambda df: df.groupBy(*self.keys, *within).agg(*aggregates)
        )

    def stored(self, oversized_only: bool = False) -> Ledgers:
        """Materialize the rows so that later passes do not recompute them."""

        def materialize_part(df: DataFrame) -> DataFrame:
            return materialize(df, "ledgers")

        def materialize_regular(df: DataFrame) -> DataFrame:
            return (
                df
                if oversized_only
                else spread(materialize_part(df), self.keys, self.n_regular)
            )

        return self.branch(materialize_regular, materialize_part)

    def pooled(self, *columns: str) -> Ledgers:
        """Combine the given columns of all ledgers into a single ledger, materialized for reuse."""
        return Ledgers.of(self.rows.select(*columns), keys=()).stored()

    def lookup(self, lookup_df: DataFrame) -> Ledgers:
        """Left join `lookup_df` on the ledger keys. It must have at most one row per ledger."""
        return self.branch(
            lambda df: df.join(lookup_df, list(self.keys), "left"),
            lambda df: self._lookup_oversized(df, lookup_df),
        )

    def annotate(self, within: Sequence[str], **aggregates: Column) -> Ledgers:
        """Add aggregates to each row, grouped by the ledger keys and the `within` columns."""
        group_keys = [*self.keys, *within]

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            stats = materialize(
                df.groupBy(*group_keys).agg(*named(aggregates)), "figures"
            )
            return _join_materialized(df, stats, group_keys)

        return self.branch(
            lambda df: _with_window_aggregates(df, group_keys, aggregates),
            aggregate_and_join,
        )

    def numbered(
        self, name: str, order_by: Sequence[str], only: Column | None = None
    ) -> Ledgers:
        """Add a 1-based row number per ledger, sorted by `order_by`. Rows failing `only` get null."""
        is_included = lit(True) if only is None else coalesce(only, lit(False))

        def number_regular(df: DataFrame) -> DataFrame:
            running_window = (
                Window.partitionBy(*self.keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            return df.withColumn(
                name, when(is_included, count_if(is_included).over(running_window))
            )

        def number_oversized(df: DataFrame) -> DataFrame:
            numbered_df = ranking.with_running_total(
                df.where(is_included), self.keys, order_by, lit(1)
            )
            numbered_df = numbered_df.withColumnRenamed("running", name).drop("total")
            return numbered_df.unionByName(
                df.where(~is_included), allowMissingColumns=True
            )

        return self.branch(number_regular, number_oversized)

    def percentiles(self, fractions: ranking.Fractions) -> DataFrame:
        """Return one row per ledger with an array of exact percentiles per column (nulls as 0)."""
        exact_aggregates = named(ranking.exact_percentile_aggregates(fractions))
        return self.branch(
            lambda df: df.groupBy(*self.keys).agg(*exact_aggregates),
            lambda df: ranking.distributed_percentiles(df, self.keys, fractions),
        ).rows

    def with_percentiles(
        self, fractions: ranking.Fractions, estimate: bool = False
    ) -> Ledgers:
        """Add each ledger's `percentiles` to its rows; `estimate` approximates the oversized ones."""

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            df = materialize(df, "ledgers")
            if estimate:
                approx_aggregates = named(
                    ranking.estimated_percentile_aggregates(fractions)
                )
                stats = df.groupBy(*self.keys).agg(*approx_aggregates)
            else:
                stats = ranking.distributed_percentiles(df, self.keys, fractions)
            return _join_materialized(df, materialize(stats, "percentiles"), self.keys)

        exact_aggregates = ranking.exact_percentile_aggregates(fractions)
        return self.branch(
            lambda df: _with_window_aggregates(df, self.keys, exact_aggregates),
            aggregate_and_join,
        )

    def _lookup_oversized(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if isinstance(self.oversized_keys, Column):
            lookup_df = materialize(lookup_df.where(self.oversized_keys), "lookup")
        elif self.oversized_keys is not None:
            lookup_df = materialize(
                lookup_df.join(self.oversized_keys, list(self.keys), "semi"), "lookup"
            )
        return _join_materialized(df, lookup_df, self.keys)


def _join_materialized(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a materialized table. Spark broadcasts it if small enough, or else splits the join."""
    if keys:
        return skew_aware_join(df, lookup_df, keys, "left")
    scalar_subquery = lookup_df.select(struct("*")).scalar()
    return (
        df.withColumn("_found", scalar_subquery).select("*", "_found.*").drop("_found")
    )


def _matches_any_key(keys: Sequence[Row], schema: StructType) -> Column:
    """Build an IN predicate for `keys`. On a single column, it is pushed down to the file scan."""
    if len(schema) == 1:
        return col(schema.names[0]).isin([key[0] for key in keys])
    return struct(*schema.names).isin(
        [struct(*map(lit, key)).cast(schema) for key in keys]
    )


def _with_window_aggregates(
    df: DataFrame, partition_keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*partition_keys)
    return df.withColumns(
        {name: value.over(window) for name, value in aggregates.items()}
    )
