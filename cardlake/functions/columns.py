"""General-purpose column helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnan, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a delivery's header."""
    return col("`" + name.replace("`", "``") + "`")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since Spark orders NaN above every number."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in float_columns}
    )


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``, returning 0 if there are none."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))


def unpivot_columns(
    columns: dict[str, Column], label_col: str, value_col: str
) -> Column:
    """Unpivot ``columns`` into one row per entry, with its key in ``label_col`` and its value in ``value_col``."""
    structs = [
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in columns.items()
    ]
    return inline(array(*structs))
