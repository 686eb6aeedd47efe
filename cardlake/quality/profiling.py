"""Column profiling and referential integrity checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    when,
)

from cardlake.functions.columns import named, nan_as_null, total
from cardlake.operators import sizing


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, missing count, exact distinct count and top value frequency for every column."""
    counts = reduce(
        DataFrame.unionByName, (_value_counts(name, df) for name, df in tables.items())
    )
    is_not_null = col("filled")
    return counts.groupBy("table_name", "column_name").agg(
        total("rows").alias("row_count"),
        total("rows", where=~is_not_null).alias("missing_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, col("rows")).otherwise(0)).alias("top_count"),
    )


def audit_foreign_keys(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count null and dangling foreign keys in each child table.

    ``relationships`` maps each child table name to ``(child, parent_keys)``. ``parent_keys`` must hold the parent's
    distinct keys in a single column that also exists in the child.
    """
    audits = [
        _audit_foreign_key(name, child, parent_keys)
        for name, (child, parent_keys) in relationships.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per distinct value of each column, adding a zero-count row per column to cover empty tables."""
    normalized_df = nan_as_null(df)
    row_count = df.count()
    high_cardinality_cols = _find_high_cardinality_columns(normalized_df, row_count)
    num_tasks = sizing.get_task_count(df.sparkSession, row_count)
    counts = [
        _count_high_cardinality_values(normalized_df, name, num_tasks)
        for name in high_cardinality_cols
    ]
    if low_cardinality_cols := [
        name for name in df.columns if name not in high_cardinality_cols
    ]:
        counts.append(
            _count_low_cardinality_values(normalized_df, low_cardinality_cols)
        )
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(df.columns)), lit(False), lit(0)
    )
    all_counts = reduce(DataFrame.union, [*counts, zero_counts])
    return all_counts.toDF("column_name", "filled", "rows").withColumn(
        "table_name", lit(table_name)
    )


def _find_high_cardinality_columns(df: DataFrame, row_count: int) -> list[str]:
    """Return columns whose estimated cardinality exceeds the per-task limit. Final counts are exact either way."""
    if row_count <= sizing.TASK_ROWS:
        return []
    estimates = df.agg(
        *(approx_count_distinct(named(name), 0.1) for name in df.columns)
    ).first()
    return [
        name
        for name, estimate in zip(df.columns, estimates)
        if estimate > sizing.TASK_ROWS
    ]


def _count_low_cardinality_values(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Count values of low-cardinality columns in a single scan, with partial aggregation before the shuffle."""
    columns = [named(name) for name in column_names]
    grouping_column = coalesce(
        *(when(grouping(named(name)) == 0, name) for name in column_names)
    )
    return (
        df.groupingSets([[column] for column in columns], *columns)
        .agg(grouping_column.alias("_column"), count("*").alias("_rows"))
        .select(
            "_column",
            reduce(lambda a, b: a | b, (column.isNotNull() for column in columns)),
            "_rows",
        )
    )


def _count_high_cardinality_values(
    df: DataFrame, column_name: str, num_tasks: int
) -> DataFrame:
    """Count values of a high-cardinality column, pre-aggregating only hot keys and repartitioning the rest first."""
    values = df.select(named(column_name).alias("value"))
    hot_key_hashes = [
        row["_key"]
        for row in sizing.find_hot_keys(values, ["value"], tasks=num_tasks).collect()
    ]
    is_hot_key = sizing.key_hash(["value"]).isin(hot_key_hashes)
    subsets = values.filter(is_hot_key), values.filter(~is_hot_key).repartition(
        num_tasks, "value"
    )
    counts = reduce(
        DataFrame.union, (subset.groupBy("value").count() for subset in subsets)
    )
    return counts.select(lit(column_name), col("value").isNotNull(), "count")


def _audit_foreign_key(
    table_name: str, child: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    (join_key,) = parent_keys.columns
    is_dangling = col(join_key).isNotNull() & col("found").isNull()
    return (
        child.groupBy(join_key)
        .agg(count("*").alias("rows"))
        .join(parent_keys.withColumn("found", lit(True)), join_key, "left")
        .agg(
            lit(table_name).alias("child_table"),
            total("rows").alias("row_count"),
            total("rows", where=col(join_key).isNull()).alias("null_rows"),
            total("rows", where=is_dangling).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )
    )
