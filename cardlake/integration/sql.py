"""DuckDB reference queries used to test the integration jobs with their default parameters."""

from cardlake.quality.sql import CLEAN_TRANSACTIONS, KNOWN_CARD_IDS

COST = "interest_rate * 1000 + commission + insurance_fee"
AUDIT_COLUMNS = (
    "DATE '2026-06-17' AS load_date, TIMESTAMP '2026-06-17 00:00:00' AS load_timestamp"
)


def build_lookup_condition(lookup_alias: str, card_alias: str, attribute: str) -> str:
    """Build the join condition that matches a card's raw code to the equivalence table."""
    return f"""{lookup_alias}.attribute = '{attribute}' AND (
        ({card_alias}.processor = 'A' AND {lookup_alias}.value_processor_a = {card_alias}.{attribute}_raw)
        OR ({card_alias}.processor = 'B' AND {lookup_alias}.value_processor_b = {card_alias}.{attribute}_raw))"""


def build_standardized_query(cards_query: str) -> str:
    """Build a query that adds the standard type and status to ``cards_query``."""
    return f"""
    SELECT c.*, t.value_standard AS card_type, s.value_standard AS status FROM ({cards_query}) c
    LEFT JOIN equivalence_table_extended t ON {build_lookup_condition("t", "c", "card_type")}
    LEFT JOIN equivalence_table_extended s ON {build_lookup_condition("s", "c", "status")}
    """


def priced(cards_query: str) -> str:
    """Build a query that adds the tariff and monthly cost to ``cards_query``."""
    return f"""
    SELECT c.*, interest_rate, commission, insurance_fee, {COST} AS monthly_total_cost
    FROM ({cards_query}) c LEFT JOIN financial_rules USING (processor, card_type_raw)
    """


CONFORMED_FEED = """
SELECT card_id_a AS card_id, customer_id, card_type_a AS card_type_raw, status_a AS status_raw, 'A' AS processor
FROM cards_processor_a
"""

UNIFY_PROCESSORS = f"""
SELECT *, CAST(NULL AS DATE) AS issue_date FROM ({CONFORMED_FEED})
UNION ALL SELECT card_id_b, customer_id, card_type_b, status_b, 'B', issue_date FROM cards_processor_b
"""

VALID_CARD_IDS = KNOWN_CARD_IDS

STANDARDIZE_CODES = build_standardized_query(UNIFY_PROCESSORS)

ATTACH_FINANCIAL_RULES = (
    f"SELECT * EXCLUDE (monthly_total_cost) FROM ({priced(UNIFY_PROCESSORS)})"
)

MONTHLY_TOTAL_COST = (
    f"SELECT processor, card_id, monthly_total_cost FROM ({priced(UNIFY_PROCESSORS)})"
)

STAMPED_CARDS = f"SELECT *, {AUDIT_COLUMNS} FROM ({UNIFY_PROCESSORS})"

PRICED_COLUMNS = "card_id, customer_id, card_type, status, processor, interest_rate, commission, insurance_fee, monthly_total_cost"

EXPORT_PRICED_CARDS = f"SELECT {PRICED_COLUMNS} FROM ({priced(STANDARDIZE_CODES)})"

CARDS_FINANCIAL_MASTER = f"SELECT *, {AUDIT_COLUMNS} FROM ({EXPORT_PRICED_CARDS})"


def build_latest_changes_query(cutoff: str) -> str:
    """Build a query for each card's latest update that took effect before ``cutoff``."""
    return f"""
    SELECT * FROM processor_card_updates WHERE changed_at < TIMESTAMP '{cutoff}'
    QUALIFY row_number() OVER (PARTITION BY processor, card_id ORDER BY changed_at DESC, update_id DESC) = 1
    """


def build_apply_changes_query(updates_query: str) -> str:
    """Build a query that applies upserts and deletes to the extracts. Expects at most one update per card."""
    return f"""
    SELECT processor, card_id, customer_id, card_type_raw, status_raw, update_id FROM ({updates_query}) WHERE NOT removed
    UNION ALL SELECT processor, card_id, customer_id, card_type_raw, status_raw, NULL
    FROM ({UNIFY_PROCESSORS}) ANTI JOIN ({updates_query}) USING (processor, card_id)
    """


def build_master_snapshot_query(cutoff: str) -> str:
    """Build a query for a snapshot of the priced cards as of ``cutoff`` (exclusive)."""
    return f"SELECT {PRICED_COLUMNS} FROM ({priced(build_standardized_query(build_apply_changes_query(build_latest_changes_query(cutoff))))})"


LATEST_CHANGES = build_latest_changes_query("infinity")

CARDS_AFTER_CHANGES = build_apply_changes_query(LATEST_CHANGES)

MASTER_AS_OF = build_master_snapshot_query("2026-06-18")

MASTER_UPSERT = f"""
SELECT processor, card_id, customer_id, card_type, status, monthly_total_cost, update_id
FROM ({priced(build_standardized_query(CARDS_AFTER_CHANGES))})
"""

MASTER_LOAD_DIFF = f"""
WITH old_load AS (
    SELECT processor, card_id, list_sort(list(DISTINCT row(customer_id, card_type, status))) AS old_content
    FROM ({STANDARDIZE_CODES}) WHERE card_id IS NOT NULL GROUP BY processor, card_id
), new_load AS (
    SELECT processor, card_id, list_sort(list(DISTINCT row(customer_id, card_type, status))) AS new_content
    FROM ({build_standardized_query(CARDS_AFTER_CHANGES)}) WHERE card_id IS NOT NULL GROUP BY processor, card_id
)
SELECT processor, card_id,
       CASE WHEN old_content IS NULL THEN 'added' WHEN new_content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM old_load FULL JOIN new_load USING (processor, card_id) WHERE old_content IS DISTINCT FROM new_content
"""

CARD_VERSION_HISTORY = """
WITH moments AS (
    SELECT *, row(customer_id, card_type_raw, status_raw, removed) AS state
    FROM processor_card_updates WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY processor, card_id, changed_at ORDER BY update_id DESC) = 1
), openings AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY processor, card_id ORDER BY changed_at)
)
SELECT processor, card_id, row_number() OVER card AS version_no, customer_id, card_type_raw, status_raw, removed,
       changed_at AS valid_from, lead(changed_at) OVER card AS valid_to
FROM openings WINDOW card AS (PARTITION BY processor, card_id ORDER BY changed_at)
"""

SPEND_WHILE_BLOCKED = f"""
SELECT tx_id, card_id, amount, tx_date, update_id, changed_at
FROM (
    SELECT * FROM (SELECT *, row_number() OVER () AS row_id FROM ({CLEAN_TRANSACTIONS}))
    JOIN processor_card_updates USING (card_id) WHERE changed_at < CAST(tx_date AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
) n
WHERE NOT removed AND EXISTS (
    FROM equivalence_table_extended e WHERE e.value_standard = 'BLOCKED' AND {build_lookup_condition("e", "n", "status")})
"""

MASTER_COST_ROLLUP = f"""
SELECT CAST(3 - bit_count(grouping(processor, card_type, status)) AS INTEGER) AS depth, processor, card_type, status,
       count(*) AS master_rows, count(*) - count(monthly_total_cost) AS unpriced_rows,
       sum(monthly_total_cost) AS total_cost, avg(monthly_total_cost) AS mean_cost
FROM ({EXPORT_PRICED_CARDS}) GROUP BY ROLLUP (processor, card_type, status) HAVING count(*) > 0
"""

CUSTOMER_MONTHLY_COST = f"""
SELECT customer_id, segment, count(*) AS active_cards, count(*) - count(price) AS unpriced_cards,
       sum(price) AS monthly_cost
FROM (
    SELECT customer_id, processor, card_id, max(monthly_total_cost) AS price
    FROM ({EXPORT_PRICED_CARDS}) WHERE status = 'ACTIVE' AND card_id IS NOT NULL GROUP BY ALL
) JOIN customers USING (customer_id) GROUP BY ALL
"""

PROCESSOR_SWITCH_SAVINGS = f"""
SELECT *, current_cost - other_cost AS saving
FROM (
    SELECT c.*,
           (SELECT min({COST}) FROM financial_rules f
            WHERE f.processor = c.processor AND f.card_type_raw = c.card_type_raw) AS current_cost,
           (SELECT min({COST}) FROM financial_rules f
            JOIN equivalence_table_extended e ON {build_lookup_condition("e", "f", "card_type")}
            WHERE f.processor <> c.processor AND {build_lookup_condition("e", "c", "card_type")}) AS other_cost
    FROM (SELECT DISTINCT processor, card_id, card_type_raw FROM ({UNIFY_PROCESSORS}) WHERE card_id IS NOT NULL) c
) WHERE current_cost - other_cost > 0.005
"""

CLEAN_SPEND_BY_PRODUCT = f"""
SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, processor, card_type, count(*) AS tx_count,
       count(DISTINCT card_id) AS card_count, sum(amount) AS total_amount
FROM ({CLEAN_TRANSACTIONS}) JOIN (
    SELECT * FROM ({STANDARDIZE_CODES})
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY processor, card_type NULLS LAST) = 1
) USING (card_id) GROUP BY ALL
"""

LOOKUP_COVERAGE = f"""
SELECT processor, 'card_type' AS attribute, card_type_raw AS raw_value, feed_rows,
       (SELECT count(*) FROM equivalence_table_extended e WHERE {build_lookup_condition("e", "c", "card_type")})
           AS equivalence_matches,
       (SELECT count(*) FROM financial_rules f
        WHERE f.processor = c.processor AND f.card_type_raw = c.card_type_raw) AS tariff_matches
FROM (SELECT processor, card_type_raw, count(*) AS feed_rows FROM ({UNIFY_PROCESSORS}) GROUP BY ALL) c
UNION ALL
SELECT processor, 'status', status_raw, feed_rows,
       (SELECT count(*) FROM equivalence_table_extended e WHERE {build_lookup_condition("e", "c", "status")}), NULL
FROM (SELECT processor, status_raw, count(*) AS feed_rows FROM ({UNIFY_PROCESSORS}) GROUP BY ALL) c
"""

PROCESSOR_CARD_CONFLICTS = f"""
SELECT card_id, count(*) FILTER (processor = 'A') AS rows_a, count(*) FILTER (processor = 'B') AS rows_b,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT card_type_raw) AS type_count,
       count(DISTINCT status_raw) AS status_count
FROM ({UNIFY_PROCESSORS}) WHERE card_id IS NOT NULL GROUP BY card_id HAVING count(*) > 1
"""

PROCESSOR_OVERLAP_BY_SEGMENT = """
SELECT segment, count(*) FILTER (a AND NOT b) AS only_a, count(*) FILTER (b AND NOT a) AS only_b,
       count(*) FILTER (a AND b) AS with_both, count(*) FILTER (NOT a AND NOT b) AS with_neither
FROM (
    SELECT segment, EXISTS (FROM cards_processor_a p WHERE p.customer_id = c.customer_id) AS a,
           EXISTS (FROM cards_processor_b p WHERE p.customer_id = c.customer_id) AS b
    FROM customers c
) GROUP BY segment
"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE holdings AS (
    SELECT DISTINCT card_id, customer_id FROM ({UNIFY_PROCESSORS}) WHERE card_id IS NOT NULL AND customer_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.customer_id AS member, b.customer_id AS neighbour FROM holdings a JOIN holdings b USING (card_id)
), reached AS (
    SELECT customer_id, customer_id AS member FROM holdings
    UNION SELECT customer_id, neighbour FROM reached JOIN neighbours USING (member)
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

GROUP_MONTHLY_COST = f"""
SELECT group_id, group_size, count(*) AS active_cards, sum(price) AS monthly_cost
FROM (
    SELECT group_id, group_size, processor, card_id, max(monthly_total_cost) AS price
    FROM ({EXPORT_PRICED_CARDS}) JOIN ({LINKED_CUSTOMER_GROUPS}) USING (customer_id)
    WHERE status = 'ACTIVE' AND card_id IS NOT NULL GROUP BY ALL
) GROUP BY ALL
"""

CARD_REPLACEMENT_CHAINS = """
WITH RECURSIVE predecessors AS (
    SELECT card_id, arg_max(replaces_card_id, update_id) AS predecessor
    FROM processor_card_updates WHERE replaces_card_id IS NOT NULL GROUP BY card_id
), descendants AS (
    SELECT card_id, predecessor AS original_card_id, CAST(1 AS BIGINT) AS replacements
    FROM predecessors WHERE predecessor NOT IN (SELECT card_id FROM predecessors)
    UNION ALL
    SELECT p.card_id, original_card_id, replacements + 1
    FROM descendants d JOIN predecessors p ON p.predecessor = d.card_id
)
SELECT card_id, original_card_id, replacements,
       (SELECT min(issue_date) FROM cards_processor_b WHERE card_id_b = original_card_id) AS original_issue_date,
       original_card_id IS NULL AS in_loop
FROM predecessors LEFT JOIN descendants USING (card_id)
"""
