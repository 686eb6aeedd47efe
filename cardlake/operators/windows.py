"""Skew-aware window functions for groups that are too large for one task.

A plain window sorts each group in a single task. Here ``with_blocks`` range-partitions hot-key groups into
blocks of consecutive rows, and ``apply_block_window`` evaluates the window per block and combines the result
with one aggregate row per block. Other groups are not split, and the rows are shuffled once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from cardlake.operators.ordering import literal_rows, with_range_bucket
from cardlake.operators.sizing import find_hot_keys, key_hash, get_task_count

HOT, BLOCK = BLOCK_COLUMNS = ("_hot", "_block")
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in two phases: within blocks and across blocks.

    ``inside`` computes the value within a block and ``summary`` aggregates a block. ``across`` derives the
    cross-block value from a group's block aggregates, and ``combine`` merges it with the within-block value.
    The cross-block value is null for groups that were not split. ``restart`` lists extra partition columns.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    restart: tuple[str, ...] = ()


def running_sum(value: Column, restart: tuple[str, ...] = ()) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null value, including the current row.

    The sum resets when a ``restart`` column changes. These must be monotonic in the sort order, e.g. a date's month.
    """
    return WindowMeasure(
        inside=lambda row_window: F.sum(value).over(_cumulative_frame(row_window)),
        summary=F.sum(value),
        across=lambda block_agg, block_window: F.sum(block_agg).over(
            _preceding_frame(block_window)
        ),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        restart=restart,
    )


def position() -> WindowMeasure:
    """Build a measure for the 1-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Build a measure for the sum of a value over the whole group."""
    return WindowMeasure(
        inside=lambda row_window: F.sum(value).over(_unbounded_frame(row_window)),
        summary=F.sum(value),
        across=lambda block_agg, block_window: F.sum(block_agg).over(
            _unbounded_frame(block_window)
        ),
        combine=lambda local_sum, group_total: coalesce(group_total, local_sum),
    )


def lag_value(value: Column, order_col: str) -> WindowMeasure:
    """Build a measure for the lag of a non-null value; null for a group's first row."""
    return WindowMeasure(
        inside=lambda row_window: lag(value).over(row_window),
        summary=max_by(value, order_col),
        across=lambda block_agg, block_window: lag(block_agg).over(block_window),
        combine=coalesce,
    )


def following(value: Column, order_col: str) -> WindowMeasure:
    """Build a measure for the lead of a non-null value; null for a group's last row."""
    return WindowMeasure(
        inside=lambda row_window: lead(value).over(row_window),
        summary=min_by(value, order_col),
        across=lambda block_agg, block_window: lead(block_agg).over(block_window),
        combine=coalesce,
    )


def with_blocks(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    gather: bool = False,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``BLOCK_COLUMNS``: a hot-key flag and a block id based on ranges of the non-null ``order_cols``.

    Without keys, the whole DataFrame is one hot group. Range boundaries come from a bounded sample, so call
    this where the input is cheapest to compute, e.g. before deduplication.

    With ``gather``, rows are repartitioned by keys and block up front, so deduplication and a subsequent window
    or aggregation share one shuffle. The number of tasks and blocks then scales with the data, not their size.

    ``merge`` is applied to the result to combine rows that tie on ``keys`` and ``order_cols``. A run of ties longer
    than a block needs map-side aggregation, so it is merged separately before repartitioning. Without ``merge``,
    such a run disables repartitioning for all rows.
    """
    num_tasks = get_task_count(df.sparkSession, df.count()) if gather else 1
    sort_key = struct(key_hash(keys).alias("_key"), *order_cols)
    stride = ceil(array_size("_places") / (col("_tasks") * BLOCKS_PER_TASK))
    sorted_samples = sort_array(collect_list(sort_key)).alias("_places")
    hot_keys_df = find_hot_keys(
        df.select(*keys, *order_cols), keys, sorted_samples, tasks=num_tasks
    )
    boundaries_df = hot_keys_df.select(
        inline(F.filter("_places", lambda _, index: index % stride == 0))
    )
    boundaries = sorted(boundaries_df.collect())

    flagged_df = df.withColumn(
        HOT, key_hash(keys).isin({boundary["_key"] for boundary in boundaries})
    )
    boundary_array = literal_rows(boundaries, boundaries_df.schema)
    bucketed_df = with_range_bucket(
        flagged_df, BLOCK, when(col(HOT), sort_key), boundary_array, len(boundaries)
    )
    if gather and len(set(boundaries)) == len(boundaries):
        bucketed_df = bucketed_df.repartition(num_tasks, *keys, BLOCK)
    elif gather and merge:
        # In a long run of ties, a row's sort key equals the last two boundaries at or below it.
        in_long_run = col(HOT) & get(boundary_array, col(BLOCK) - 2).eqNullSafe(
            sort_key
        )
        remaining_df = bucketed_df.filter(~in_long_run).repartition(
            num_tasks, *keys, BLOCK
        )
        return (
            merge(remaining_df)
            .union(merge(bucketed_df.filter(in_long_run)))
            .repartition(num_tasks, *keys, BLOCK)
        )
    return merge(bucketed_df) if merge else bucketed_df


def apply_block_window(
    df: DataFrame, keys: list[str], order_cols: list[str], **measures: WindowMeasure
) -> DataFrame:
    """Add the measures, as if computed over a window partitioned by ``keys`` and ordered by ``order_cols``.

    ``df`` must come from ``with_blocks`` with the same keys and ordering. The broadcast holds one row per
    block of a hot group, and there are only a few blocks per task regardless of data size.
    """
    result_df = df
    restarts = dict.fromkeys(measure.restart for measure in measures.values())
    for restart in restarts:
        group_cols = [*keys, *restart]
        group_measures = {
            name: measure
            for name, measure in measures.items()
            if measure.restart == restart
        }
        # Sort by the other measures' restart columns first. This preserves row order and lets all share one sort.
        sort_prefix = [
            name for other in restarts for name in other if name not in restart
        ]
        row_window = Window.partitionBy(*keys, BLOCK, *restart).orderBy(
            *sort_prefix, *order_cols
        )
        cross_block_df = broadcast(
            _aggregate_across_blocks(df, group_cols, group_measures)
        )
        result_df = (
            result_df.withColumns(
                {
                    name: measure.inside(row_window)
                    for name, measure in group_measures.items()
                }
            )
            .join(cross_block_df, struct(*group_cols, BLOCK) == col("_place"), "left")
            .withColumns(
                {
                    name: m.combine(col(name), col("_others")[name])
                    for name, m in group_measures.items()
                }
            )
            .drop("_place", "_others")
        )
    return result_df


def top_n_per_group(
    df: DataFrame, keys: list[str], order_cols: list[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the group limit within each task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    return ranked_df.filter(col(rank_col) <= n)


def _aggregate_across_blocks(
    df: DataFrame, group_cols: list[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    # HOT is always true here. It avoids Spark's unpartitioned-window warning on these few rows when there are no keys.
    block_window = Window.partitionBy(HOT, *group_cols).orderBy(BLOCK)
    cross_block_values = struct(
        *(m.across(col(name), block_window).alias(name) for name, m in measures.items())
    )
    return (
        df.filter(HOT)
        .groupBy(*group_cols, BLOCK)
        .agg(
            bool_and(HOT).alias(HOT),
            *(measure.summary.alias(name) for name, measure in measures.items())
        )
        .select(
            struct(*group_cols, BLOCK).alias("_place"),
            cross_block_values.alias("_others"),
        )
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
