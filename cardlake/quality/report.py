"""Build the feed's data quality report as flat entries and as a JSON document."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardlake.functions.columns import named, nan_as_null
from cardlake.quality import checks
from cardlake.schemas import BIGINT, STRING, schema
from cardlake.sources.text_files import read_written_json, write_json

# The report's Spanish-speaking consumers and their tools depend on these field names.
COUNT_FIELDS = (
    "duplicados",
    "duplicados_tx_id",
    "fechas_futuras",
    "card_ids_invalidos",
    "montos_negativos",
)
ID_LIST_FIELDS = (
    "tx_ids_fecha_futura",
    "card_ids_invalidos_valores",
    "tx_ids_monto_negativo",
)
REPORT_ENTRY_SCHEMA = schema(report_field=STRING, item=STRING, total=BIGINT)
ENTRIES_PER_PAGE = 100_000


def build_report_entries(
    feed: DataFrame, known_cards: DataFrame, as_of: date
) -> DataFrame:
    """Build the report as rows of ``report_field``, ``item`` and ``total``.

    Each count field has one row with a null item. ID lists have one row per offending ID, ``nulls`` has
    one per column with missing values, and ``campos_no_documentados`` has one per undocumented column.
    """
    tx_id = col("tx_id")
    card_id = col("card_id")
    null_item = lit(None)
    always_true = lit(True)

    def build_entry(
        field: str, item: Column, condition: Column, total: Column | int = 1
    ) -> Column:
        values = (lit(field), item.cast("string"), lit(total).cast("bigint"))
        return when(
            condition,
            struct(
                *(
                    value.alias(name)
                    for value, name in zip(values, REPORT_ENTRY_SCHEMA.names)
                )
            ),
        )

    def build_check_entries(
        count_field: str,
        list_field: str,
        item: Column,
        condition: Column,
        total: Column | int = 1,
    ) -> list:
        return [
            build_entry(count_field, null_item, condition, total),
            build_entry(list_field, item, condition & item.isNotNull(), total),
        ]

    row_entries = [
        *(
            build_entry("nulls", lit(name), named(name).isNull())
            for name in feed.columns
        ),
        *build_check_entries(
            "fechas_futuras", "tx_ids_fecha_futura", tx_id, col("_future")
        ),
        *build_check_entries(
            "montos_negativos", "tx_ids_monto_negativo", tx_id, checks.is_negative()
        ),
    ]
    card_entries = build_check_entries(
        "card_ids_invalidos",
        "card_ids_invalidos_valores",
        card_id,
        always_true,
        col("row_count"),
    )
    static_entries = [
        *(build_entry(field, null_item, always_true, 0) for field in COUNT_FIELDS),
        *(
            build_entry("campos_no_documentados", lit(name), always_true)
            for name in checks.undocumented_columns(feed)
        ),
    ]
    entry_sources = [
        (nan_as_null(feed).withColumn("_future", checks.is_future(as_of)), row_entries),
        (checks.unknown_card_counts(feed, known_cards), card_entries),
        (feed.sparkSession.range(0, 1, 1, 1), static_entries),
    ]
    duplicate_counts = checks.duplicate_counts(feed).select(
        "check_name", null_item.cast("string"), "observed"
    )
    entry_dfs = [df.select(inline(array(*entries))) for df, entries in entry_sources]
    return (
        reduce(DataFrame.union, [*entry_dfs, duplicate_counts])
        .dropna(subset=["report_field"])
        .groupBy("report_field", "item")
        .agg(F.sum("total").alias("total"))
    )


def build_report_document(entries: DataFrame, num_pages: int = 1) -> DataFrame:
    """Build one row per page with a fixed schema: the ten report fields, ``page`` (1-based) and ``pages``.

    ID lists grow with the feed, so each list is hash-partitioned across pages, with every ID on exactly one page.
    Counts and per-column fields describe the whole feed and are repeated on every page.
    """
    field, item = col("report_field"), col("item")

    def get_count(name: str) -> Column:
        return F.max(when(field == name, col("total"))).alias(name)

    def collect_items(name: str, item_type: str) -> Column:
        return sort_array(
            collect_list(when(field == name, item.try_cast(item_type)))
        ).alias(name)

    null_counts = sort_array(
        collect_list(when(field == "nulls", struct("item", "total")))
    )
    assigned_page = array(pmod(xxhash64(item), lit(num_pages)) + 1)
    all_pages = sequence(lit(1), lit(num_pages))
    return (
        entries.withColumn(
            "page",
            explode(
                when(field.isin(*ID_LIST_FIELDS), assigned_page).otherwise(all_pages)
            ),
        )
        .groupBy("page", lit(num_pages).cast("bigint").alias("pages"))
        .agg(
            map_from_entries(null_counts).alias("nulls"),
            get_count("duplicados"),
            get_count("duplicados_tx_id"),
            get_count("fechas_futuras"),
            collect_items("tx_ids_fecha_futura", "bigint"),
            get_count("card_ids_invalidos"),
            collect_items("card_ids_invalidos_valores", "string"),
            collect_items("campos_no_documentados", "string"),
            get_count("montos_negativos"),
            collect_items("tx_ids_monto_negativo", "bigint"),
        )
        .orderBy("page")
    )


def write_report(
    entries: DataFrame, path: str, entries_per_page: int = ENTRIES_PER_PAGE
) -> DataFrame:
    """Overwrite the ``entries`` and ``document`` JSON outputs under ``path`` and return the stored entries."""
    stored_df = write_json(entries, f"{path}/entries")
    write_json(
        build_report_document(stored_df, stored_df.count() // entries_per_page + 1),
        f"{path}/document",
    )
    return stored_df


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report entries stored under ``path``."""
    return read_written_json(spark, f"{path}/entries", REPORT_ENTRY_SCHEMA)
