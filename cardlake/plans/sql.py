"""DuckDB reference queries for testing the batch jobs with their default parameters."""

from cardlake.analytics import sql as analytics
from cardlake.integration.sql import CARDS_FINANCIAL_MASTER
from cardlake.quality.sql import CLEAN_TRANSACTIONS, CLEANING_YIELD, QUALITY_REPORT


def row_counts(queries: dict[str, str]) -> str:
    """Build SQL that returns the name and row count of each query."""
    selects = (
        f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql})"
        for name, sql in queries.items()
    )
    return " UNION ALL ".join(selects)


PREVIEWS = {
    f"preview_{table}": f"FROM {table} LIMIT 5"
    for table in ("customers", "cards", "card_transactions")
}

STAGES = {
    "analytics": {
        "customers_by_segment": analytics.CUSTOMERS_BY_SEGMENT,
        "volume_by_card_type": analytics.VOLUME_BY_CARD_TYPE,
        "blocked_card_holders": analytics.BLOCKED_CARD_HOLDERS,
        "avg_amount_by_customer": analytics.AVG_AMOUNT_BY_CUSTOMER,
        "above_percentile": analytics.ABOVE_PERCENTILE,
        "orphan_transactions": analytics.ORPHAN_TRANSACTIONS,
        "cards_financial_master": CARDS_FINANCIAL_MASTER,
    },
    "quality": {
        "quality_report": QUALITY_REPORT,
        "clean_transactions": CLEAN_TRANSACTIONS,
    },
    "load": {"loaded_transactions": CLEAN_TRANSACTIONS},
}

ANALYTICS_RUN = row_counts(PREVIEWS | STAGES["analytics"])

DATA_QUALITY_RUN = CLEANING_YIELD

FULL_BATCH_RUN = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM ({row_counts(queries)})"
    for stage, queries in STAGES.items()
)
