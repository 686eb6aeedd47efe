"""DuckDB reference queries used to test the data quality jobs with their default parameters."""

TODAY = "DATE '2026-06-17'"

KNOWN_CARD_IDS = """
SELECT * FROM (SELECT card_id_a AS card_id FROM cards_processor_a UNION SELECT card_id_b FROM cards_processor_b)
WHERE card_id IS NOT NULL
"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a yyyy-MM-dd date, yielding null for invalid values."""
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS DATE) END"


FEED_COLUMNS = "tx_id, card_id, amount, tx_date, extra_column"
AMOUNT_NAN_AS_NULL = "CASE WHEN NOT isnan(amount) THEN amount END"

ANNOTATED_FEED = f"""
SELECT tx_id, card_id, {AMOUNT_NAN_AS_NULL} AS amount, tx_date, extra_column,
       {parse_date_sql("tx_date")} AS day, coalesce(card_id IN ({KNOWN_CARD_IDS}), false) AS known
FROM transactions_anomalies
"""

CLEAN_TRANSACTIONS = f"""
SELECT tx_id, card_id, amount, day AS tx_date FROM ({ANNOTATED_FEED}) WHERE known AND amount > 0 AND day <= {TODAY}
"""

NULL_PROFILE = f"""
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM (SELECT {FEED_COLUMNS} FROM ({ANNOTATED_FEED})))
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
) WHERE missing_count > 0
"""

DUPLICATE_ROWS = f"SELECT count(*) - count(DISTINCT row({FEED_COLUMNS})) AS duplicados FROM ({ANNOTATED_FEED})"

DUPLICATE_KEYS = "SELECT count(*) - count(DISTINCT row(tx_id)) AS duplicados_tx_id FROM transactions_anomalies"

FUTURE_DATES = f"SELECT {FEED_COLUMNS} FROM ({ANNOTATED_FEED}) WHERE day > {TODAY}"

NEGATIVE_AMOUNTS = f"SELECT {FEED_COLUMNS} FROM ({ANNOTATED_FEED}) WHERE amount < 0"

UNKNOWN_CARDS = f"SELECT {FEED_COLUMNS} FROM ({ANNOTATED_FEED}) WHERE NOT known"

KEEP_KNOWN_CARDS = f"SELECT {FEED_COLUMNS} FROM ({ANNOTATED_FEED}) WHERE known"

UNDOCUMENTED_COLUMNS = """
SELECT 'extra_column' AS column_name, count(extra_column) AS filled_count,
       count(*) FILTER (extra_column IS NULL) AS missing_count
FROM transactions_anomalies
"""

PARSE_FEED_DATES = f"SELECT tx_id, tx_date, day AS parsed_date FROM ({ANNOTATED_FEED})"

COMPLETE_ROWS = f"""
SELECT {FEED_COLUMNS} FROM ({ANNOTATED_FEED}) WHERE card_id IS NOT NULL AND amount IS NOT NULL AND tx_date IS NOT NULL
"""

DOCUMENTED_COLUMNS_ONLY = (
    f"SELECT tx_id, card_id, amount, tx_date FROM ({ANNOTATED_FEED})"
)

EXPORT_CHECK_COUNTS = f"""
UNPIVOT (
    SELECT count(*) AS rows_read, count(*) FILTER (card_id IS NULL) AS nulls_card_id,
           count(*) FILTER (amount IS NULL) AS nulls_amount, count(*) FILTER (tx_date IS NULL) AS nulls_tx_date,
           ({DUPLICATE_ROWS}) AS duplicados, ({DUPLICATE_KEYS}) AS duplicados_tx_id,
           count(*) FILTER (day > {TODAY}) AS fechas_futuras, count(*) FILTER (NOT known) AS card_ids_invalidos,
           count(*) FILTER (amount < 0) AS montos_negativos
    FROM ({ANNOTATED_FEED})
) ON COLUMNS(*) INTO NAME check_name VALUE observed
"""

QUALITY_REPORT = f"""
SELECT check_name AS report_field, CAST(NULL AS VARCHAR) AS item, observed AS total
FROM ({EXPORT_CHECK_COUNTS}) WHERE check_name <> 'rows_read' AND check_name NOT LIKE 'nulls%'
UNION ALL SELECT 'nulls', * FROM ({NULL_PROFILE})
UNION ALL SELECT 'campos_no_documentados', 'extra_column', 1
UNION ALL SELECT 'tx_ids_fecha_futura', CAST(tx_id AS VARCHAR), count(*)
          FROM ({FUTURE_DATES}) WHERE tx_id IS NOT NULL GROUP BY tx_id
UNION ALL SELECT 'card_ids_invalidos_valores', card_id, count(*)
          FROM ({UNKNOWN_CARDS}) WHERE card_id IS NOT NULL GROUP BY card_id
UNION ALL SELECT 'tx_ids_monto_negativo', CAST(tx_id AS VARCHAR), count(*)
          FROM ({NEGATIVE_AMOUNTS}) WHERE tx_id IS NOT NULL GROUP BY tx_id
"""

CLEANING_YIELD = f"""
SELECT count(*) AS rows_read, (SELECT count(*) FROM ({CLEAN_TRANSACTIONS})) AS rows_kept FROM transactions_anomalies
"""

CLEANING_FUNNEL = f"""
WITH fates AS (
    SELECT CASE WHEN card_id IS NULL OR amount IS NULL OR day IS NULL THEN 2 WHEN day > {TODAY} THEN 3
                WHEN NOT known THEN 4 WHEN amount <= 0 THEN 5 ELSE 6 END AS dropped_at
    FROM ({ANNOTATED_FEED})
)
SELECT step_no, step_name, (SELECT count(*) FROM fates WHERE dropped_at > step_no) AS rows_left,
       (SELECT count(*) FROM fates WHERE dropped_at = step_no) AS rows_removed
FROM (VALUES (1, 'read'), (2, 'complete'), (3, 'not_future'), (4, 'known_card'), (5, 'positive')) t(step_no, step_name)
"""

QUARANTINE_REJECTED_ROWS = f"""
SELECT {FEED_COLUMNS}, concat_ws(',',
    CASE WHEN card_id IS NULL THEN 'missing_card' END,
    CASE WHEN card_id IS NOT NULL AND NOT known THEN 'unknown_card' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN amount = 0 THEN 'zero_amount' END,
    CASE WHEN tx_date IS NULL THEN 'missing_date' END,
    CASE WHEN tx_date IS NOT NULL AND day IS NULL THEN 'malformed_date' END,
    CASE WHEN day > {TODAY} THEN 'future_date' END) AS reasons
FROM ({ANNOTATED_FEED}) WHERE (known AND amount > 0 AND day <= {TODAY}) IS NOT TRUE
"""

NORMALIZED_CARD_ID = "translate(trim(u.card_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
YEAR_FIRST_DATE_PATTERNS = "|".join(
    sep.join(["[0-9]{4}", "[0-9]{2}", "[0-9]{2}"]) for sep in ["", "-", "–", "/", "[.]"]
)

REPAIRABLE_ROWS = f"""
WITH tidied AS (
    SELECT tx_id, if(card_id IN ({KNOWN_CARD_IDS}), card_id, {NORMALIZED_CARD_ID}) AS card_id, amount, reasons,
           regexp_replace(tx_date, '[^0-9]', '', 'g') AS digits
    FROM ({QUARANTINE_REJECTED_ROWS}) u
    WHERE regexp_full_match(tx_date, ' *({YEAR_FIRST_DATE_PATTERNS})([T ][0-9][0-9](:[0-9][0-9]){{1,2}})? *')
)
SELECT tx_id, card_id, amount, {parse_date_sql("concat_ws('-', digits[1:4], digits[5:6], digits[7:8])")} AS tx_date, reasons
FROM tidied WHERE card_id IN ({KNOWN_CARD_IDS}) AND amount > 0 AND tx_date <= {TODAY}
"""

DUPLICATE_TX_IDS = f"""
SELECT tx_id, count(*) AS row_count, count(DISTINCT row({FEED_COLUMNS})) AS version_count, nullif(concat_ws(',',
    CASE WHEN count(DISTINCT row(card_id)) > 1 THEN 'card_id' END,
    CASE WHEN count(DISTINCT row(amount)) > 1 THEN 'amount' END,
    CASE WHEN count(DISTINCT row(tx_date)) > 1 THEN 'tx_date' END,
    CASE WHEN count(DISTINCT row(extra_column)) > 1 THEN 'extra_column' END), '') AS differing_columns
FROM ({ANNOTATED_FEED}) GROUP BY tx_id HAVING count(*) > 1
"""

DEDUPLICATE_CLEAN_FEED = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({CLEAN_TRANSACTIONS}) WHERE tx_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY tx_id) = 1
"""

MALFORMED_DATE_SHAPES = f"""
SELECT regexp_replace(regexp_replace(tx_date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT tx_date) AS distinct_values, min(tx_date) AS example,
       count(*) FILTER (known AND amount > 0) AS lost_rows
FROM ({ANNOTATED_FEED}) WHERE tx_date IS NOT NULL AND day IS NULL GROUP BY ALL
"""

DAILY_QUALITY_TREND = f"""
SELECT tx_date, row_count, rejected, rejected / row_count AS reject_rate,
       sum(rejected) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
       coalesce(rejected * sum(row_count) OVER earlier > 2 * row_count * sum(rejected) OVER earlier, false) AS incident
FROM (
    SELECT day AS tx_date, count(*) AS row_count, count(*) FILTER ((known AND amount > 0) IS NOT TRUE) AS rejected
    FROM ({ANNOTATED_FEED}) WHERE day <= {TODAY} GROUP BY day
) WINDOW earlier AS (ORDER BY tx_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

UNKNOWN_CARD_VALUES = f"""
SELECT u.card_id, row_count,
       CASE WHEN k.card_id IS NOT NULL THEN 'formatting'
            WHEN u.card_id IN (SELECT card_id FROM processor_card_updates) THEN 'new_card'
            ELSE 'unexplained' END AS cause,
       k.card_id AS repaired_id
FROM (SELECT card_id, count(*) AS row_count FROM ({UNKNOWN_CARDS}) WHERE card_id IS NOT NULL GROUP BY ALL) u
LEFT JOIN ({KNOWN_CARD_IDS}) k ON k.card_id = {NORMALIZED_CARD_ID}
"""

UNKNOWN_CARD_SUGGESTIONS = f"""
WITH known AS ({KNOWN_CARD_IDS}), positions AS (
    SELECT card_id AS id, unnest(range(1, length(card_id) + 2)) AS i
    FROM (SELECT DISTINCT card_id FROM ({UNKNOWN_CARDS}))
), letters AS (
    SELECT *, unnest((SELECT list_distinct(flatten(list(string_split(card_id, '')))) FROM known)) AS letter
    FROM positions
), edited AS (
    SELECT id, left(id, i - 1) || letter || substr(id, i) AS suggested_id, 'insert' AS edit FROM letters
          WHERE letter <> ''
    UNION SELECT id, left(id, i - 1) || letter || substr(id, i + 1), 'replace' FROM letters
          WHERE letter <> '' AND i <= length(id)
    UNION SELECT id, left(id, i - 1) || substr(id, i + 1), 'delete' FROM positions
    UNION SELECT id, left(id, i - 1) || substr(id, i + 1, 1) || substr(id, i, 1) || substr(id, i + 2), 'swap'
          FROM positions
)
SELECT id AS card_id, suggested_id, edit FROM edited WHERE suggested_id IN (FROM known)
"""

FREQUENT_FEED_CARDS = f"""
SELECT card_id, count(*) AS estimated_rows, known FROM ({ANNOTATED_FEED}) WHERE card_id IS NOT NULL
GROUP BY card_id, known HAVING count(*) >= 0.002 * (SELECT count(card_id) FROM transactions_anomalies)
"""

PROFILED_COLUMNS = {
    "customers": "customer_id, full_name, segment, register_date",
    "cards": "card_id, customer_id, card_type, status",
    "card_transactions": "tx_id, card_id, amount, tx_date",
    "cards_processor_a": "card_id_a, customer_id, card_type_a, status_a",
    "cards_processor_b": "card_id_b, customer_id, card_type_b, status_b, issue_date",
    "transactions_anomalies": FEED_COLUMNS,
}

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
           CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS missing_count, count(v) AS distinct_count,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {AMOUNT_NAN_AS_NULL if column == "amount" else column} AS v, count(*) AS n FROM {table} GROUP BY 1)
    """ for table, columns in PROFILED_COLUMNS.items() for column in columns.split(", ")
)

REFERENTIAL_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, count(*) AS row_count, count(*) FILTER ({key} IS NULL) AS null_rows,
           count({key}) FILTER (lost) AS dangling_rows, count(DISTINCT {key}) FILTER (lost) AS dangling_keys
    FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent}) AS lost FROM {child})
    """
    for child, key, parent in [
        ("card_transactions", "card_id", "cards"),
        ("cards", "customer_id", "customers"),
        ("cards_processor_a", "customer_id", "customers"),
        ("cards_processor_b", "customer_id", "customers"),
        ("transactions_anomalies", "card_id", f"({KNOWN_CARD_IDS})"),
    ]
)

CLIPPED_AMOUNT_LIMITS = """
WITH RECURSIVE purchases AS (
    SELECT card_type, amount FROM card_transactions JOIN cards USING (card_id) WHERE amount > 0
), passes AS (
    SELECT card_type, count(*) AS all_rows, count(*) AS kept_rows, min(amount) AS low_amount,
           max(amount) AS high_amount, avg(ln(amount)) AS mean, stddev_pop(ln(amount)) AS deviation
    FROM purchases GROUP BY card_type
    UNION ALL
    SELECT s.card_type, all_rows, count(*), min(amount), max(amount), avg(ln(amount)), stddev_pop(ln(amount))
    FROM passes s JOIN purchases p ON p.card_type IS NOT DISTINCT FROM s.card_type
    WHERE amount BETWEEN low_amount AND high_amount AND abs(ln(amount) - mean) <= 3 * deviation + 1e-9
    GROUP BY s.card_type, all_rows, kept_rows HAVING count(*) < kept_rows
)
SELECT card_type, kept_rows, all_rows - kept_rows AS dropped_rows, low_amount, high_amount, exp(mean) AS typical_amount
FROM passes QUALIFY kept_rows = min(kept_rows) OVER (PARTITION BY card_type)
"""
