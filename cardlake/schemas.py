"""Declared schemas of the source tables and of the tables that several jobs share."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS_SCHEMA = schema(
    customer_id=BIGINT, full_name=STRING, segment=STRING, register_date=DATE
)
CARDS_SCHEMA = schema(
    card_id=BIGINT, customer_id=BIGINT, card_type=STRING, status=STRING
)
LEDGER_SCHEMA = schema(tx_id=BIGINT, card_id=BIGINT, amount=DOUBLE, tx_date=DATE)

# The unvalidated feed keeps dates as strings because missing and unparseable dates are different data quality issues.
FEED_SCHEMA = schema(tx_id=BIGINT, card_id=STRING, amount=DOUBLE, tx_date=STRING)
DELIVERED_FEED_SCHEMA = schema(FEED_SCHEMA, extra_column=STRING)
CLEAN_FEED_SCHEMA = schema(tx_id=BIGINT, card_id=STRING, amount=DOUBLE, tx_date=DATE)
FEED_LINES_SCHEMA = schema(file_id=BIGINT, line_no=BIGINT, line=STRING)

CARD_NOTICES_SCHEMA = schema(
    update_id=BIGINT,
    processor=STRING,
    card_id=STRING,
    customer_id=BIGINT,
    card_type_raw=STRING,
    status_raw=STRING,
    replaces_card_id=STRING,
    removed=BOOLEAN,
    changed_at=TIMESTAMP,
)
TARIFFS_SCHEMA = schema(
    processor=STRING,
    card_type_raw=STRING,
    interest_rate=DOUBLE,
    commission=DOUBLE,
    insurance_fee=DOUBLE,
)
BENEFIT_TERMS_SCHEMA = schema(TARIFFS_SCHEMA, benefit=STRING)
PRODUCT_RULES_SCHEMA = schema(
    rule_id=BIGINT,
    processor=STRING,
    card_type_raw=STRING,
    except_status_raw=STRING,
    issued_before=DATE,
    target_type=STRING,
)

WIDE_TRANSACTIONS_SCHEMA = schema(
    tx_id=BIGINT,
    tx_date=DATE,
    customer_id=BIGINT,
    full_name=STRING,
    segment=STRING,
    card_id=BIGINT,
    card_type=STRING,
    card_status=STRING,
    amount=DOUBLE,
    register_date=DATE,
)
DAILY_KPIS_SCHEMA = schema(
    tx_date=DATE,
    segment=STRING,
    card_type=STRING,
    total_transacciones=BIGINT,
    monto_total=DOUBLE,
)


def card_feed_column_map(processor: str) -> dict[str, str]:
    """Map a processor's source column names, suffixed with its ID, to the canonical names."""
    suffix = processor.lower()
    return {
        f"card_id_{suffix}": "card_id",
        "customer_id": "customer_id",
        f"card_type_{suffix}": "card_type_raw",
        f"status_{suffix}": "status_raw",
    }


def card_feed(processor: str) -> StructType:
    """Return the required schema for a processor's card extract."""
    column_map = card_feed_column_map(processor)
    return schema(
        **{
            source: CARD_NOTICES_SCHEMA[target].dataType
            for source, target in column_map.items()
        }
    )


RAW_CODE_PREFIX = "value_processor_"


def build_equivalences_schema(processors: tuple[str, ...]) -> StructType:
    """Build the schema of the manually maintained code lookup, with one raw code column per processor."""
    raw_code_columns = {
        RAW_CODE_PREFIX + processor.lower(): STRING for processor in processors
    }
    return schema(attribute=STRING, **raw_code_columns, value_standard=STRING)
