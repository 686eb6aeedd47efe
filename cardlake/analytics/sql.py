"""DuckDB reference queries used to test the analytics jobs with their default parameters."""

CENTS = "CAST(round(amount * 100) AS BIGINT)"
MONTH = "CAST(date_trunc('month', tx_date) AS DATE)"

ENRICHED_TRANSACTIONS = """
SELECT t.tx_id, t.tx_date, h.customer_id, h.full_name, h.segment, t.card_id, c.card_type,
       c.status AS card_status, t.amount, h.register_date
FROM card_transactions t JOIN cards c USING (card_id) JOIN customers h USING (customer_id)
"""

FILTERED_TRANSACTIONS = "SELECT * FROM card_transactions WHERE (amount > 0 AND tx_date IS NOT NULL) IS NOT TRUE"

TRANSACTIONS_BY_AMOUNT = (
    "SELECT * FROM card_transactions ORDER BY amount DESC NULLS LAST, tx_id"
)

MONTHLY_VOLUME = f"""
SELECT {MONTH} AS month, count(*) AS total_transacciones, sum(amount) AS monto_total
FROM card_transactions GROUP BY ALL
"""

CUSTOMERS_BY_SEGMENT = "SELECT segment, count(*) AS total_clientes FROM customers GROUP BY ALL ORDER BY ALL"

VOLUME_BY_CARD_TYPE = """
SELECT card_type, count(*) AS total_transacciones, sum(amount) AS monto_total
FROM card_transactions JOIN cards USING (card_id) GROUP BY ALL ORDER BY monto_total DESC NULLS LAST
"""

BLOCKED_CARD_HOLDERS = """
SELECT full_name, segment, card_type, status FROM cards JOIN customers USING (customer_id) WHERE status = 'Blocked'
"""

AVG_AMOUNT_BY_CUSTOMER = f"""
SELECT full_name, avg(amount) AS monto_promedio FROM ({ENRICHED_TRANSACTIONS}) GROUP BY ALL HAVING count(*) > 3
"""

AMOUNT_PERCENTILE = (
    "SELECT quantile_cont(amount, 0.9) AS threshold FROM card_transactions"
)

ABOVE_PERCENTILE = f"""
SELECT tx_id, amount FROM card_transactions WHERE amount > ({AMOUNT_PERCENTILE}) ORDER BY amount DESC
"""

ORPHAN_TRANSACTIONS = "SELECT tx_id, card_id, amount FROM card_transactions ANTI JOIN cards USING (card_id)"

KPI_CUBE = f"""
SELECT CAST(grouping(month, segment, card_type) AS INTEGER) AS rolled_up, month, segment, card_type,
       count(*) AS total_transacciones, sum(amount) AS monto_total, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, {MONTH} AS month FROM ({ENRICHED_TRANSACTIONS}))
GROUP BY CUBE (month, segment, card_type) HAVING count(*) > 0
"""

ROLLING_DAILY_VOLUME = f"""
WITH dated AS (
    SELECT card_type, tx_date, {CENTS} AS cents
    FROM card_transactions JOIN cards USING (card_id) WHERE tx_date IS NOT NULL
), calendar AS (
    SELECT card_type, CAST(unnest(
        (SELECT generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY) FROM dated)) AS DATE) AS tx_date
    FROM (SELECT DISTINCT card_type FROM dated)
), daily AS (
    SELECT c.card_type, c.tx_date, count(d.tx_date) AS tx_count, CAST(coalesce(sum(cents), 0) AS BIGINT) AS day_cents
    FROM calendar c LEFT JOIN dated d ON d.card_type IS NOT DISTINCT FROM c.card_type AND d.tx_date = c.tx_date
    GROUP BY ALL
)
SELECT *, CAST(sum(day_cents) OVER (days ROWS 6 PRECEDING) AS BIGINT) AS cents_7d,
       CAST(sum(day_cents) OVER (days ROWS 29 PRECEDING) AS BIGINT) AS cents_30d
FROM daily WINDOW days AS (PARTITION BY card_type ORDER BY tx_date)
"""

SEGMENT_AMOUNT_PERCENTILES = f"""
SELECT segment, card_type, count(*) AS amount_count, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99
FROM ({ENRICHED_TRANSACTIONS}) WHERE amount IS NOT NULL GROUP BY ALL
"""

TOP_CUSTOMERS_BY_SEGMENT = f"""
SELECT month, segment,
       CAST(row_number() OVER (PARTITION BY month, segment ORDER BY net_cents DESC, customer_id) AS INTEGER) AS place,
       customer_id, full_name, net_cents
FROM (
    SELECT {MONTH} AS month, segment, customer_id, full_name, CAST(sum({CENTS}) AS BIGINT) AS net_cents
    FROM ({ENRICHED_TRANSACTIONS}) WHERE tx_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
) QUALIFY place <= 10
"""

CUSTOMER_PROFILE = f"""
WITH listed AS (
    SELECT card_id_a AS card_id, customer_id FROM cards_processor_a
    UNION SELECT card_id_b, customer_id FROM cards_processor_b
), spending AS (
    SELECT customer_id, count(*) AS tx_count, sum({CENTS}) AS net_cents,
           min(tx_date) AS first_tx_date, max(tx_date) AS last_tx_date
    FROM card_transactions JOIN cards USING (card_id) GROUP BY ALL
)
SELECT h.customer_id, segment,
       (SELECT count(*) FROM cards c WHERE c.customer_id = h.customer_id) AS card_count,
       (SELECT count(*) FROM cards c WHERE c.customer_id = h.customer_id AND status = 'Active') AS active_cards,
       (SELECT count(*) FROM cards c WHERE c.customer_id = h.customer_id AND status = 'Blocked') AS blocked_cards,
       (SELECT count(card_id) FROM listed l WHERE l.customer_id = h.customer_id) AS processor_cards,
       coalesce(tx_count, 0) AS tx_count, CAST(coalesce(net_cents, 0) AS BIGINT) AS net_cents,
       first_tx_date, last_tx_date
FROM customers h LEFT JOIN spending s ON s.customer_id = h.customer_id
"""

REGISTRATION_COHORT_ACTIVITY = f"""
WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', register_date) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', register_date)) AS cohort_size
    FROM customers
)
SELECT cohort_month, {MONTH} AS activity_month, cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS active_share
FROM card_transactions JOIN cards USING (card_id) JOIN members USING (customer_id)
WHERE amount > 0 AND tx_date >= cohort_month GROUP BY 1, 2, 3
"""

CARD_RUNNING_TOTAL = f"""
SELECT tx_id, card_id, tx_date, row_number() OVER card AS line_no,
       CAST(sum(cents) OVER card AS BIGINT) AS running_cents, CAST(sum(cents) OVER card_month AS BIGINT) AS month_cents
FROM (SELECT DISTINCT *, coalesce({CENTS}, 0) AS cents FROM card_transactions)
WHERE card_id IS NOT NULL AND tx_date IS NOT NULL
WINDOW card AS (PARTITION BY card_id ORDER BY tx_date, tx_id),
       card_month AS (PARTITION BY card_id, {MONTH} ORDER BY tx_date, tx_id)
"""

LATE_TRANSACTIONS = """
SELECT *, CAST(ledger_date - tx_date AS INTEGER) AS days_late
FROM (
    SELECT *, max(tx_date) OVER (ORDER BY tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ledger_date
    FROM (SELECT DISTINCT tx_id, tx_date FROM card_transactions WHERE tx_date IS NOT NULL)
) WHERE tx_date < ledger_date
"""

DORMANT_ACTIVE_CARDS = """
SELECT *, CAST(DATE '2026-06-17' - last_tx_date AS INTEGER) AS idle_days
FROM (
    SELECT card_id, customer_id, max(tx_date) FILTER (tx_date <= DATE '2026-06-17') AS last_tx_date
    FROM cards LEFT JOIN card_transactions USING (card_id) WHERE status = 'Active' GROUP BY ALL
) WHERE last_tx_date IS NULL OR last_tx_date <= DATE '2026-06-17' - 90
"""

DOUBLE_CHARGES = """
SELECT card_id, tx_date, amount, count(*) AS charge_count, min(tx_id) AS first_tx_id, max(tx_id) AS last_tx_id
FROM (SELECT DISTINCT * FROM card_transactions)
WHERE card_id IS NOT NULL AND tx_date IS NOT NULL AND amount > 0 GROUP BY ALL HAVING count(*) >= 2
"""

REFUND_MATCHING = """
SELECT r.*, p.tx_id AS purchase_tx_id, CAST(r.tx_date - p.tx_date AS INTEGER) AS days_between
FROM card_transactions r LEFT JOIN card_transactions p
  ON p.card_id = r.card_id AND p.amount = -r.amount AND p.tx_date <= r.tx_date AND p.tx_date >= r.tx_date - 60
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.tx_id ORDER BY p.tx_date DESC, p.tx_id DESC) = 1
"""

CARD_AMOUNT_OUTLIERS = """
SELECT tx_id, card_id, amount, median(amount) OVER card AS card_median
FROM (SELECT DISTINCT * FROM card_transactions WHERE card_id IS NOT NULL AND amount > 0)
WINDOW card AS (PARTITION BY card_id)
QUALIFY count(*) OVER card >= 10 AND amount - 10 * card_median > 0.001
"""
