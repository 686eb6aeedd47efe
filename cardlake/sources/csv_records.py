"""Read RFC 4180 CSV in parallel, including quoted values that contain line breaks.

Spark's reader cannot split files in multiline mode; this one can. A line continues a record if an odd number of
quotes precedes it, so counting quotes per split tells each task whether it starts inside a quoted value.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    rtrim,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from cardlake.functions.csv_fields import split_fields, unquote
from cardlake.sources.scratch import materialize, temporary_steps

SPLIT_KEYS = ["path", "split_start"]


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the result of ``parse_fields`` so that repeated reads do not parse the CSV again."""
    with temporary_steps(spark):
        parsed_df = parse_fields(spark, path)
        renamed_df = parsed_df.toDF(
            *(f"field_{index}" for index in range(len(parsed_df.columns)))
        )
        return materialize(renamed_df, lasting=True).toDF(*parsed_df.columns)


def parse_fields(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV file, or a folder of files with identical headers, into string columns named by the header.

    Records end in LF or CRLF, in any mix, and blank ones are skipped. An empty field is null, but ``""`` is an empty
    string. Malformed quoting or a wrong field count fails the job that reads the result.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
            (regexp_count("value", lit('"')) % 2).alias("odd"),
        )
    )
    splits = materialize(_describe_splits(lines))
    header = _parse_header(splits, path)
    record = _strip_carriage_return(col("line"))
    parsed_df = (
        _assemble_records(lines, splits)
        .filter(_is_non_blank())
        .select("line", split_fields(record).alias("fields"))
    )
    error = raise_error(
        concat(lit(f"{path} has a MALFORMED record: "), substring("line", 1, 200))
    )
    validated_df = parsed_df.select(
        when(array_size("fields") == len(header), col("fields")).otherwise(error)
    )
    raw_fields = [col("fields")[index] for index in range(len(header))]
    values = (when(field != "", unquote(field)) for field in raw_fields)
    return validated_df.toDF("fields").select(*values).toDF(*header)


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Count the lines with an odd number of quotes in and before each split, and find each file's header line."""
    file_window = Window.partitionBy("path")
    splits = lines.groupBy(*SPLIT_KEYS).agg(F.sum("odd").alias("odd_lines"))
    first_splits = lines.filter((col("split_start") == 0) & _is_non_blank()).groupBy(
        *SPLIT_KEYS
    )
    headers = first_splits.agg(
        F.min("serial").alias("serial"), min_by("line", "serial").alias("header")
    )
    return splits.join(headers, SPLIT_KEYS, "left").select(
        *SPLIT_KEYS,
        "odd_lines",
        (
            F.sum("odd_lines").over(file_window.orderBy("split_start"))
            - col("odd_lines")
        ).alias("odd_before"),
        (F.sum("odd_lines").over(file_window) % 2 == 1).alias("unclosed"),
        "header",
        coalesce("serial", lit(-1)).alias("header_serial"),
    )


def _parse_header(splits: DataFrame, path: str) -> list[str]:
    names = transform(split_fields(_strip_carriage_return(col("header"))), unquote)
    header_rows = (
        splits.dropna(subset=["header"])
        .select(names.alias("names"), "unclosed")
        .distinct()
        .take(2)
    )
    if any(row["unclosed"] or row["names"] is None for row in header_rows):
        raise ValueError(f"{path} has MALFORMED quoting")
    if len(header_rows) != 1:
        raise ValueError(f"{path} must have a header, and the same one in every file")
    header = [
        name or f"_c{index}" for index, name in enumerate(header_rows[0]["names"])
    ]
    if len({name.lower() for name in header}) < len(header):
        raise ValueError(f"{path} names a column twice")
    return header


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one ``line`` per record, merging multiline records. Only splits with such records are sorted."""
    data_lines = lines.join(splits.drop("header"), SPLIT_KEYS).filter(
        col("serial") > col("header_serial")
    )
    is_single_line_only = (col("odd_lines") == 0) & (col("odd_before") % 2 == 0)
    split_window = (
        Window.partitionBy(*SPLIT_KEYS)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prior_odd_lines = col("odd_before") + F.sum("odd").over(split_window) - col("odd")
    # Counting only a file's lines with an odd number of quotes, multiline record n runs from line 2n to line 2n + 1.
    multiline_id = when(
        (prior_odd_lines % 2 == 1) | (col("odd") == 1), shiftright(prior_odd_lines, 1)
    )
    tagged_df = data_lines.filter(~is_single_line_only).withColumn(
        "spanning", multiline_id
    )
    sorted_lines = sort_array(collect_list(struct("split_start", "serial", "line")))
    multiline_df = (
        tagged_df.dropna(subset=["spanning"])
        .groupBy("path", "spanning")
        .agg(sorted_lines.alias("parts"))
    )
    return (
        data_lines.filter(is_single_line_only)
        .select("line")
        .union(tagged_df.filter(col("spanning").isNull()).select("line"))
        .union(multiline_df.select(array_join("parts.line", "\n")))
    )


def _is_non_blank() -> Column:
    return btrim("line", lit(" \t\r")) != ""


def _strip_carriage_return(line: Column) -> Column:
    return rtrim(line, lit("\r"))
