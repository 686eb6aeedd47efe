"""DuckDB reference queries used in tests for the expected output of the rule jobs with default parameters."""

from cardlake.integration.sql import (
    STANDARDIZE_CODES,
    UNIFY_PROCESSORS,
    build_lookup_condition,
    priced,
)
from cardlake.quality.sql import CLEAN_TRANSACTIONS

MIGRATE_GOLD = """
SELECT card_id_a AS card_id, card_type_a AS card_type_raw, status_a AS status_raw,
       if(migrated, 'GOLD', value_standard) AS card_type, migrated
FROM (SELECT *, (card_type_a = 'GOLD_A' AND status_a <> 'BLOCKED_A') IS TRUE AS migrated FROM cards_processor_a)
LEFT JOIN equivalence_table_extended ON attribute = 'card_type' AND value_processor_a = card_type_a
"""

LEGACY_SILVER = """
SELECT card_id_b AS card_id, card_type_b AS card_type_raw, issue_date,
       if(card_type_b = 'SILVER_B' AND year(issue_date) < 2020, 'LEGACY_SILVER', value_standard) AS card_type
FROM cards_processor_b
LEFT JOIN equivalence_table_extended ON attribute = 'card_type' AND value_processor_b = card_type_b
"""

RECLASSIFIED_CARDS = f"""
SELECT processor, card_id, value_standard AS standard_type,
       CASE WHEN processor = 'A' AND card_type_raw = 'GOLD_A' AND status_raw <> 'BLOCKED_A' THEN 'GOLD'
            WHEN processor = 'B' AND card_type_raw = 'SILVER_B' AND year(issue_date) < 2020 THEN 'LEGACY_SILVER'
            ELSE value_standard END AS card_type
FROM ({UNIFY_PROCESSORS}) c LEFT JOIN equivalence_table_extended e ON {build_lookup_condition("e", "c", "card_type")}
"""

RULE_IN_SCOPE = """(r.processor IS NULL OR r.processor = c.processor)
 AND (r.card_type_raw IS NULL OR r.card_type_raw = c.card_type_raw)
 AND (r.except_status_raw IS NULL OR r.except_status_raw <> c.status_raw)"""

RULE_APPLIES = (
    f"{RULE_IN_SCOPE} AND (r.issued_before IS NULL OR c.issue_date < r.issued_before)"
)

APPLY_PRODUCT_RULES = f"""
SELECT c.processor, c.card_id, c.card_type_raw, r.rule_id, r.target_type
FROM (SELECT *, row_number() OVER () AS row_id FROM ({UNIFY_PROCESSORS})) c LEFT JOIN product_rules r ON {RULE_APPLIES}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY r.rule_id) = 1
"""

PRODUCT_RULE_AUDIT = f"""
SELECT rule_id, target_type,
       EXISTS (FROM equivalence_table_extended WHERE attribute = 'card_type' AND value_standard = target_type)
           AS target_is_standard,
       (SELECT count(*) FROM ({UNIFY_PROCESSORS}) c WHERE {RULE_APPLIES}) AS matching_cards,
       (SELECT count(*) FROM ({APPLY_PRODUCT_RULES}) a WHERE a.rule_id = r.rule_id) AS reclassified_cards,
       (SELECT count(*) FROM ({UNIFY_PROCESSORS}) c
        WHERE {RULE_IN_SCOPE} AND r.issued_before IS NOT NULL AND c.issue_date IS NULL) AS undated_cards
FROM product_rules r
"""

IS_BRONZE = "((processor = 'A' AND card_type_raw = 'BRONZE_A') OR (processor = 'B' AND card_type_raw = 'BRONZE_B'))"

CLEAN_MONTHLY_USAGE = f"""
SELECT card_id, CAST(date_trunc('month', tx_date) AS DATE) AS month, count(*) AS tx_mes
FROM ({CLEAN_TRANSACTIONS}) GROUP BY ALL
"""

HIGH_USAGE_BRONZE = f"""
SELECT * FROM ({CLEAN_MONTHLY_USAGE})
WHERE tx_mes > 20 AND card_id IN (SELECT card_id FROM ({UNIFY_PROCESSORS}) WHERE {IS_BRONZE})
"""

PREMIUM_CUSTOMERS = """
SELECT customer_id, full_name FROM customers h
WHERE segment = 'Gold' AND (SELECT count(*) FROM cards c WHERE c.customer_id = h.customer_id AND status = 'Active') >= 2
"""

COST_DESC_ORDER = """
monthly_total_cost DESC, interest_rate DESC, commission DESC, insurance_fee DESC, card_type DESC, card_type_raw DESC
"""


def with_benefit(cards_query: str, benefit: str, commission_share: float) -> str:
    """Build SQL that adds the commission and monthly cost under a benefit to a query of priced cards."""
    return f"""
    SELECT c.*, CASE WHEN c.commission IS NULL THEN NULL WHEN offered THEN least(c.commission, t.commission)
                     ELSE c.commission * {commission_share} END AS benefit_commission,
           if(monthly_total_cost IS NULL, NULL, least(c.interest_rate, t.interest_rate) * 1000 + benefit_commission
                                                + least(c.insurance_fee, t.insurance_fee)) AS benefit_cost
    FROM ({cards_query}) c LEFT JOIN (
        SELECT processor, card_type_raw, min(interest_rate) AS interest_rate, min(commission) AS commission,
               min(insurance_fee) AS insurance_fee, true AS offered
        FROM benefit_terms
        WHERE benefit = '{benefit}' AND coalesce(interest_rate, commission, insurance_fee) IS NOT NULL GROUP BY 1, 2
    ) t USING (processor, card_type_raw)
    """


REDUCED_COMMISSION_BILLING = f"""
WITH accounts AS (
    SELECT *, bool_or({IS_BRONZE} IS TRUE) OVER card AS bronze, min(issue_date) OVER card AS issued
    FROM ({with_benefit(priced(STANDARDIZE_CODES), "high_usage", 0.5)})
    WHERE card_id IS NOT NULL WINDOW card AS (PARTITION BY processor, card_id)
    QUALIFY row_number() OVER (card ORDER BY {COST_DESC_ORDER}) = 1
        AND bool_or(status IS DISTINCT FROM 'CLOSED') OVER card
), card_months AS (
    FROM accounts, (SELECT make_date(2026, unnest(range(1, 7)), 1) AS month)
    WHERE issued IS NULL OR issued <= last_day(month)
)
SELECT processor, card_id, month, card_type, coalesce(tx_mes, 0) AS tx_count, bronze AND tx_count > 20 AS reduced,
       commission AS list_commission, if(reduced, benefit_commission, commission) AS billed_commission,
       monthly_total_cost AS list_cost, if(reduced, benefit_cost, monthly_total_cost) AS billed_cost
FROM card_months LEFT JOIN ({CLEAN_MONTHLY_USAGE}) USING (card_id, month)
"""

PREMIUM_BENEFIT_PRICING = f"""
SELECT customer_id, processor, card_id, card_type, status, monthly_total_cost AS list_cost,
       benefit_cost AS premium_cost, list_cost - premium_cost AS saving
FROM ({with_benefit(priced(STANDARDIZE_CODES), "premium", 0)})
SEMI JOIN ({PREMIUM_CUSTOMERS}) USING (customer_id) WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, processor, card_id ORDER BY {COST_DESC_ORDER}, status DESC) = 1
"""
