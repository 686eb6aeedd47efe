"""DuckDB reference queries for testing the delivery jobs with their default parameters."""

from cardlake.quality.sql import KNOWN_CARD_IDS, TODAY, parse_date_sql

FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"

SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(line, '{FIELD_PATTERN}(,{FIELD_PATTERN})*') THEN
    [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '{FIELD_PATTERN},', 1)]
END AS fields FROM feed_lines
"""

HEADERS = f"SELECT file_id, fields AS header FROM ({SPLIT_LINES}) WHERE line_no = 1"

RECORDS = f"""
SELECT file_id, line_no, header, (len(fields) = len(header)) IS TRUE AS complete,
       [if(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, f) FOR f IN fields] AS fields
FROM ({SPLIT_LINES}) JOIN ({HEADERS}) USING (file_id) WHERE line_no > 1 AND line <> ''
"""

CSV_SCAN = f"""
WITH named AS (
    SELECT file_id, line_no, complete, fields[list_position(header, 'tx_id')] AS tx_id,
           fields[list_position(header, 'card_id')] AS card_id, fields[list_position(header, 'amount')] AS amount,
           fields[list_position(header, 'tx_date')] AS tx_date,
           fields[list_position(header, 'extra_column')] AS extra_column
    FROM ({RECORDS})
), judged AS (
    SELECT *, complete
        AND (tx_id IS NULL OR (regexp_full_match(tx_id, '{INTEGER_PATTERN}') AND try_cast(tx_id AS BIGINT) IS NOT NULL))
        AND (amount IS NULL OR regexp_full_match(amount, '{NUMBER_PATTERN}')) AS readable
    FROM named
)
SELECT file_id, line_no, try_cast(tx_id AS BIGINT) AS tx_id, card_id, try_cast(amount AS DOUBLE) AS amount, tx_date,
       extra_column, false AS malformed
FROM judged WHERE readable
UNION ALL SELECT file_id, line_no, NULL, NULL, NULL, NULL, NULL, true FROM judged WHERE NOT readable
"""

CSV_SCHEMA_INFERENCE = f"""
SELECT file_id, CAST(ordinal AS INTEGER) AS ordinal, column_name,
       CASE WHEN count(v) = 0 THEN 'STRING'
            WHEN count(v) = count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '{INTEGER_PATTERN}')) THEN 'BIGINT'
            WHEN count(v) = count(*) FILTER (regexp_full_match(v, '{NUMBER_PATTERN}')) THEN 'DOUBLE'
            WHEN count(v) = count({parse_date_sql("v")}) THEN 'DATE'
            ELSE 'STRING' END AS inferred_type,
       count(v) AS value_count
FROM (SELECT file_id, generate_subscripts(header, 1) AS ordinal, unnest(header) AS column_name FROM ({HEADERS}))
LEFT JOIN (
    SELECT file_id, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS v FROM ({RECORDS}) WHERE complete
) USING (file_id, ordinal) GROUP BY 1, 2, 3
"""

HEADER_DRIFT = f"""
WITH delivered AS (SELECT file_id, unnest(header) AS column_name FROM ({HEADERS})),
documented AS (SELECT file_id, unnest(['tx_id', 'card_id', 'amount', 'tx_date']) AS column_name FROM ({HEADERS}))
SELECT *, 'undocumented' AS finding FROM (FROM delivered EXCEPT FROM documented)
UNION ALL SELECT *, 'missing' FROM (FROM documented EXCEPT FROM delivered)
"""

GATED_DELIVERY_LOAD = f"""
SELECT *, records > 0 AND 10 * clean_records >= 9 * records AS accepted, if(accepted, clean_records, 0) AS rows_loaded
FROM (
    SELECT file_id, count(line_no) AS records,
           count(*) FILTER (card_id IN ({KNOWN_CARD_IDS}) AND amount > 0 AND {parse_date_sql("tx_date")} <= {TODAY})
               AS clean_records
    FROM ({HEADERS}) LEFT JOIN ({CSV_SCAN}) USING (file_id) GROUP BY file_id
)
"""

MERGE_DELIVERIES = f"""
SELECT tx_id, card_id, amount, tx_date, file_id, line_no FROM ({CSV_SCAN}) WHERE tx_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY file_id DESC, line_no DESC) = 1
"""
