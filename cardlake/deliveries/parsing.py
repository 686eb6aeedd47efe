"""Parsing of CSV deliveries represented as rows of file_id, line_no and line.

Line 1 of a file is its header and every other non-empty line is a record. Headers are joined to the
lines, so a single file can span any number of partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from cardlake.functions.columns import is_true
from cardlake.functions.csv_fields import (
    parse_field,
    infer_narrowest_type,
    parse_integer,
    parse_number,
    split_fields,
    unquote,
)
from cardlake.operators.joins import lookup_join
from cardlake.operators.sizing import with_accurate_size
from cardlake.schemas import DELIVERED_FEED_SCHEMA, FEED_SCHEMA


def headers(lines: DataFrame) -> DataFrame:
    """Return each file's column names, in order, as a ``header`` array."""
    column_names = transform(split_fields(col("line")), unquote)
    return lines.filter(col("line_no") == 1).select(
        "file_id", column_names.alias("header")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each record into the five feed columns and a ``malformed`` flag, keeping the raw line.

    A record is malformed if its quoting is invalid, its field count differs from the header's, or its tx_id
    or amount is neither missing nor a plain number. All five columns are then null. Dates are not validated.
    """
    layouts = headers(lines).select(
        "file_id",
        array_size("header").alias("width"),
        *(
            (array_position("header", name) - 1).cast("int").alias(f"{name}_at")
            for name in DELIVERED_FEED_SCHEMA.names
        ),
    )
    raw_fields = lookup_join(
        _split_records(lines), with_accurate_size(layouts), ["file_id"]
    ).select(
        *lines.columns,
        is_true(array_size("fields") == col("width")).alias("complete"),
        *(
            get("fields", col(f"{name}_at")).alias(name)
            for name in DELIVERED_FEED_SCHEMA.names
        ),
    )
    string_fields = raw_fields.withColumns(
        {name: parse_field(col(name)) for name in DELIVERED_FEED_SCHEMA.names}
    )
    typed_fields = string_fields.withColumns(
        {
            "id_number": parse_integer(col("tx_id")),
            "amount_number": parse_number(col("amount")),
        }
    )

    def has_parse_error(raw_col: str, parsed_col: str) -> Column:
        return col(raw_col).isNotNull() & col(parsed_col).isNull()

    is_malformed = (
        ~col("complete")
        | has_parse_error("tx_id", "id_number")
        | has_parse_error("amount", "amount_number")
    )
    source_columns = {name: name for name in DELIVERED_FEED_SCHEMA.names} | {
        "tx_id": "id_number",
        "amount": "amount_number",
    }
    feed_columns = [
        when(~col("malformed"), col(source)).alias(name)
        for name, source in source_columns.items()
    ]
    return typed_fields.withColumn("malformed", is_malformed).select(
        *lines.columns, *feed_columns, "malformed"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-null values for each column of each file.

    Records with invalid quoting or the wrong number of fields are ignored.
    """
    file_headers = with_accurate_size(headers(lines))
    values = (
        lookup_join(
            _split_records(lines),
            file_headers.select("file_id", array_size("header").alias("width")),
            ["file_id"],
        )
        .select(
            "file_id",
            posexplode(when(array_size("fields") == col("width"), col("fields"))),
        )
        .select("file_id", "pos", parse_field(col("col")).alias("value"))
    )
    inferred_types = values.groupBy("file_id", "pos").agg(
        infer_narrowest_type(col("value")).alias("inferred_type"),
        count("value").alias("value_count"),
    )
    return (
        file_headers.select("file_id", posexplode("header").alias("pos", "column_name"))
        .join(inferred_types, ["file_id", "pos"], "left")
        .fillna({"inferred_type": "STRING", "value_count": 0})
        .select(
            "file_id",
            (col("pos") + 1).alias("ordinal"),
            "column_name",
            "inferred_type",
            "value_count",
        )
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the feed schema and report undocumented and missing columns."""
    expected = lit(FEED_SCHEMA.names)
    header = col("header")
    drifted_columns = concat(
        array_except(header, expected), array_except(expected, header)
    )
    finding = when(col("column_name").isin(FEED_SCHEMA.names), "missing").otherwise(
        "undocumented"
    )
    return (
        headers(lines)
        .select("file_id", explode(drifted_columns).alias("column_name"))
        .withColumn("finding", finding)
    )


def _split_records(lines: DataFrame) -> DataFrame:
    records = lines.filter((col("line_no") > 1) & (col("line") != ""))
    return records.withColumn("fields", split_fields(col("line")))
