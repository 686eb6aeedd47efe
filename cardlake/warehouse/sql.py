"""DuckDB reference queries for the tests: the expected output of each warehouse job with default parameters."""

from cardlake.analytics.sql import ENRICHED_TRANSACTIONS
from cardlake.quality.sql import CLEAN_TRANSACTIONS, EXPORT_CHECK_COUNTS

IN_SECOND_LOAD = "(tx_id >= (SELECT min(tx_id) FROM card_transactions WHERE tx_date >= DATE '2026-06-01')) IS TRUE"

TYPED_TABLE_LOAD = f"""
SELECT count(*) AS rows_loaded, count(*) - count(tx_id) AS null_tx_ids, sum(amount) AS total_amount,
       min(tx_date) AS first_date, max(tx_date) AS last_date
FROM ({CLEAN_TRANSACTIONS})
"""

QUALITY_GATE = f"""
SELECT *, observed <= allowed AS passed, bool_and(observed <= allowed) OVER () AS load_allowed
FROM (SELECT *, (SELECT count(*) // 20 FROM transactions_anomalies) AS allowed FROM ({EXPORT_CHECK_COUNTS}))
WHERE check_name <> 'rows_read'
"""

PARTITIONED_CLUSTERED_WRITE = f"""
SELECT tx_date, count(*) AS row_count, count(DISTINCT row(segment, card_type)) AS cluster_count,
       sum(amount) AS total_amount
FROM ({ENRICHED_TRANSACTIONS}) GROUP BY tx_date
"""

DATE_RANGE_SCAN = f"""
SELECT tx_id, tx_date, segment, card_type, amount FROM ({ENRICHED_TRANSACTIONS})
WHERE tx_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""

ENRICHED_INCREMENTAL_MERGE = f"""
SELECT tx_date, count(*) FILTER (NOT in_second_load) AS rows_before, count(*) AS rows_after, sum(amount) AS total_amount
FROM (SELECT DISTINCT *, {IN_SECOND_LOAD} AS in_second_load FROM ({ENRICHED_TRANSACTIONS})) GROUP BY tx_date
"""

REFRESH_KPI_SUMMARY = f"""
SELECT tx_date, segment, card_type, count(*) AS total_transacciones, sum(amount) AS monto_total,
       bool_or(bool_or(in_second_load)) OVER (PARTITION BY tx_date) AS refreshed
FROM (SELECT *, {IN_SECOND_LOAD} AS in_second_load FROM ({ENRICHED_TRANSACTIONS})) GROUP BY 1, 2, 3
"""

EXPIRE_PARTITIONS = """
SELECT tx_date, count(*) AS rows_before, (tx_date < DATE '2025-06-17') IS TRUE AS expired,
       if(expired, 0, count(*)) AS rows_after
FROM card_transactions GROUP BY tx_date
"""

WAREHOUSE_MAINTENANCE_RUN = f"""
SELECT tx_date, expired, count(*) FILTER (NOT in_second_load) AS rows_before,
       count(*) FILTER (NOT expired) AS rows_after,
       count(DISTINCT row(segment, card_type)) FILTER (NOT expired) AS summary_rows,
       rows_after AS total_transacciones, sum(amount) FILTER (NOT expired) AS monto_total
FROM (
    SELECT *, {IN_SECOND_LOAD} AS in_second_load, (tx_date < DATE '2025-06-17') IS TRUE AS expired
    FROM ({ENRICHED_TRANSACTIONS})
) GROUP BY tx_date, expired
"""

PSEUDONYMIZED_EXPORT = """
SELECT customer_alias, card_no, segment, card_type, amount, tx_date
FROM card_transactions
JOIN (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY card_id) AS card_no FROM cards) USING (card_id)
JOIN (SELECT *, 'Cliente ' || row_number() OVER (ORDER BY customer_id) AS customer_alias FROM customers)
USING (customer_id)
"""
