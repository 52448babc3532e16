"""Summarize all points, without sampling, by binning them into multi-resolution grid cells.

Cells widen with distance from the ledger's mean, so a long tail occupies few cells. Each group of
points uses the finest grid that keeps it within its cell budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.operators.clustering.points import expand_per_feature
from pennytrail.sources.scratch import materialize

# Grid lines per unit at each level. The first grid is a single cell; the last has one cell per
# distinct point.
RESOLUTIONS = (
    0.0,
    *(2 ** (step / 2) for step in range(-6, 12)),
    *(2 ** (step / 2) for step in range(12, 84, 3)),
    math.inf,
)

# Most groups need only the coarse levels. Cell counts for the fine levels are estimated on demand.
LEVELS = range(len(RESOLUTIONS))
COARSE_LEVELS = LEVELS[:17]
_FINE_LEVELS = LEVELS[17:]

# Approximate distance from the mean, in standard deviations, at which cells start to widen.
_CORE = 0.5

# Offset that prevents grid lines from falling on the mean.
_SHIFT = 1 / math.pi


def grid_sizes(
    points: DataFrame,
    group: Sequence[str],
    width: int,
    budget: int,
    levels: Sequence[int] = LEVELS,
) -> DataFrame:
    """Return each group's `n_points` and `grids`, the estimated `n_cells` at each `level`.

    Counts come from a hash-based sample of cells, which is accurate enough for grids with at least
    `budget` cells.
    """
    sample_interval = max(budget // 64, 1)
    level = col("level")
    grid = struct(
        level, (sample_interval * approx_count_distinct("cell", 0.1)).alias("n_cells")
    )
    levels_sql = ", ".join(f"({i}, double('{RESOLUTIONS[i]!r}'))" for i in levels)
    return (
        _apply_asinh_transform(points, width)
        .selectExpr("*", f"inline(array({levels_sql})) AS (level, resolution)")
        .select(*group, level, _cell_id(width).alias("cell"))
        .where((level == 0) | (col("cell") % sample_interval == 0))
        .groupBy(*group, level)
        .agg(grid.alias("grid"), count("*").alias("n_points"))
        .groupBy(*group)
        .agg(collect_list("grid").alias("grids"), F.max("n_points").alias("n_points"))
    )


def select_finest_grids(
    sizes: DataFrame, group: Sequence[str], budget: Column | int
) -> DataFrame:
    """Select the last `resolution` before the cell count exceeds `budget`, per `grid_sizes` row."""
    first_over_budget = array_min(
        F.filter("grids", lambda grid: grid["n_cells"] > budget)["level"]
    )
    level = (
        coalesce(
            when(col("n_points") > budget, first_over_budget), lit(len(RESOLUTIONS))
        )
        - 1
    )
    return sizes.select(*group, lit(list(RESOLUTIONS))[level].alias("resolution"))


def choose_grids(
    points: DataFrame,
    coarse_sizes: DataFrame,
    group: Sequence[str],
    width: int,
    sampling_budget: int,
) -> DataFrame:
    """Run `select_finest_grids` on groups that have a `budget` and cell counts for `COARSE_LEVELS`.

    Finer grids are evaluated only for groups that stay within budget at every coarse level.
    `sampling_budget` is passed to `grid_sizes` and sets the precision of those estimates.
    """
    budget = col("budget")
    observation = Observation()
    needs_finer_grid = (col("n_points") > budget) & (
        array_max("grids.n_cells") <= budget
    )
    coarse_sizes = materialize(
        coarse_sizes.observe(
            observation, count_if(needs_finer_grid).alias("undecided")
        ),
        "grids",
    )
    if not observation.get["undecided"]:
        return select_finest_grids(coarse_sizes, group, budget)
    groups_to_refine = coarse_sizes.where(needs_finer_grid).select(*group, budget)
    points = skew_aware_join(points, groups_to_refine, group, "inner")
    fine_sizes = grid_sizes(
        points, groups_to_refine.columns, width, sampling_budget, [0, *_FINE_LEVELS]
    )
    sizes = (
        coarse_sizes.where(~needs_finer_grid)
        .select(fine_sizes.columns)
        .union(fine_sizes)
    )
    return materialize(select_finest_grids(sizes, group, budget), "grids")


def aggregate_cells(
    points: DataFrame, grids: DataFrame, group: Sequence[str], width: int
) -> DataFrame:
    """Return one row per occupied `cell` of each group in `grids`, with `resolution` and `weight`.

    `x<i>` and `z<i>` are the cell means, `corner` holds the per-feature minimums, and `variance` is
    the total variance of the scaled points. A cell of identical points keeps their exact values.
    """

    def mean_sql(name: str) -> str:
        return f"IF(min({name}) = max({name}), min({name}), avg({name}))"

    agg_exprs = (
        "count(*) AS weight",
        *(
            f"{mean_sql(name)} AS {name}"
            for name in (
                *expand_per_feature("x{0}", width),
                *expand_per_feature("z{0}", width),
            )
        ),
        f"array({', '.join(expand_per_feature('min(x{0})', width))}) AS corner",
        f"{' + '.join(expand_per_feature('var_pop(z{0})', width))} AS variance",
    )
    return (
        skew_aware_join(_apply_asinh_transform(points, width), grids, group, "inner")
        .groupBy(*group, "resolution", _cell_id(width).alias("cell"))
        .agg(*map(expr, agg_exprs))
    )


def _apply_asinh_transform(points: DataFrame, width: int) -> DataFrame:
    return points.selectExpr(
        "*", *expand_per_feature(f"asinh(offset{{0}} / {_CORE}D) AS u{{0}}", width)
    )


def _cell_id(width: int) -> Column:
    templates = "x{0}", f"floor(u{{0}} * resolution + {_SHIFT}D)"
    point_coords, cell_coords = (
        ", ".join(expand_per_feature(template, width)) for template in templates
    )
    return expr(
        f"IF(resolution = double('inf'), xxhash64({point_coords}), xxhash64({cell_coords}))"
    )
