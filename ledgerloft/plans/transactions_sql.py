"""DuckDB SQL equivalents of the transaction queries. Generated ids are omitted."""

AMOUNT = "CASE WHEN isfinite(transaction_amount) THEN transaction_amount END"

_PURCHASE_COLUMNS = """customer_id, transaction_date,
    CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS transaction_amount,
    category"""

APPENDED_TRANSACTIONS = f"""
SELECT * EXCLUDE (transaction_id) FROM customer_transactions
UNION ALL
SELECT {_PURCHASE_COLUMNS}, TIMESTAMP '2025-02-01' FROM incoming_transactions
"""

MERGED_PURCHASES = f"""
WITH offered AS (
    SELECT {_PURCHASE_COLUMNS}, min(delivered_at) AS created_at, count(*) AS copies
    FROM incoming_transactions GROUP BY 1, 2, 3, 4
), kept AS (SELECT {_PURCHASE_COLUMNS} FROM customer_transactions)
SELECT * FROM offered o ANTI JOIN kept s
  ON o.customer_id IS NOT DISTINCT FROM s.customer_id
 AND o.transaction_date IS NOT DISTINCT FROM s.transaction_date
 AND o.transaction_amount IS NOT DISTINCT FROM s.transaction_amount
 AND o.category IS NOT DISTINCT FROM s.category
"""

FIRST_LOADS = """
SELECT * FROM customer_transactions
QUALIFY created_at = min(created_at) OVER (
    PARTITION BY customer_id, transaction_date, category,
                 CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END)
"""

DELIVERY_QUALITY_METRICS = f"""
SELECT delivered_at, count(*) AS row_count,
       count(*) FILTER (customer_id IS NULL) AS null_customers,
       count(*) FILTER (transaction_date IS NULL) AS null_dates,
       count(*) FILTER ({AMOUNT} IS NULL) AS missing_amounts,
       count(*) FILTER ({AMOUNT} < 0) AS negative_amounts,
       count(*) FILTER (category IS NULL) AS null_categories,
       count(*) FILTER (category NOT IN ('clothing', 'electronics', 'entertainment', 'grocery'))
           AS unknown_categories,
       count(*) FILTER (delivered_at > transaction_date + INTERVAL 48 HOUR) AS late_rows,
       count(*) - count(DISTINCT row(customer_id, transaction_date, transaction_amount, category))
           AS repeated_rows
FROM (SELECT {_PURCHASE_COLUMNS}, delivered_at FROM incoming_transactions)
GROUP BY delivered_at
"""

CATEGORY_STATUS = """
WITH in_store AS (
    SELECT unnest(['clothing', 'electronics', 'entertainment', 'grocery']) AS category, 1 AS known
), delivered AS (
    SELECT category, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           min(delivered_at) AS first_delivered_at
    FROM incoming_transactions WHERE category IS NOT NULL GROUP BY category
)
SELECT category,
       CASE WHEN row_count IS NULL THEN 'absent'
            WHEN known = 1 THEN 'known'
            WHEN translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') IN (SELECT category FROM in_store)
                THEN 'variant'
            ELSE 'new' END AS status,
       coalesce(row_count, 0) AS row_count, coalesce(customers, 0) AS customers, first_delivered_at
FROM delivered FULL JOIN in_store USING (category)
"""

CALENDAR_FLAGS = """
SELECT transaction_id,
       CAST(isodow(transaction_date) - 1 AS INT) AS day_of_week,
       CAST(month(transaction_date) AS INT) AS month_of_year,
       CAST(hour(transaction_date) AS INT) AS hour_of_day,
       CASE WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(transaction_date) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hour
FROM customer_transactions
"""

TRANSACTION_GAPS = """
SELECT transaction_id, customer_id, row_number() OVER history AS sequence_no,
       lag(transaction_date) OVER history AS previous_date,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER history)) // 86400000000
           AS gap_days
FROM customer_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
"""

ROLLING_BY_ROWS = f"""
SELECT transaction_id, customer_id,
       avg(amount) OVER last_7 AS rolling_7d_mean_amount,
       stddev_samp(amount) OVER last_7 AS rolling_7d_std_amount,
       max(amount) OVER last_7 AS rolling_7d_max_amount,
       avg(amount) OVER last_30 AS rolling_30d_mean_amount,
       stddev_samp(amount) OVER last_30 AS rolling_30d_std_amount,
       max(amount) OVER last_30 AS rolling_30d_max_amount
FROM (SELECT *, {AMOUNT} AS amount FROM customer_transactions WHERE customer_id IS NOT NULL)
WINDOW last_7 AS (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, transaction_id
                  ROWS 6 PRECEDING),
       last_30 AS (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, transaction_id
                   ROWS 29 PRECEDING)
"""

ROLLING_BY_DAYS = f"""
SELECT transaction_id, customer_id,
       count(amount) OVER last_7 AS last_7_days_count,
       avg(amount) OVER last_7 AS last_7_days_mean,
       stddev_samp(amount) OVER last_7 AS last_7_days_std,
       max(amount) OVER last_7 AS last_7_days_max,
       count(amount) OVER last_30 AS last_30_days_count,
       avg(amount) OVER last_30 AS last_30_days_mean,
       stddev_samp(amount) OVER last_30 AS last_30_days_std,
       max(amount) OVER last_30 AS last_30_days_max
FROM (SELECT *, {AMOUNT} AS amount, epoch_us(transaction_date) AS micros
      FROM customer_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
WINDOW last_7 AS (PARTITION BY customer_id ORDER BY micros RANGE 7 * 86400000000 - 1 PRECEDING),
       last_30 AS (PARTITION BY customer_id ORDER BY micros RANGE 30 * 86400000000 - 1 PRECEDING)
"""

SPEND_BY_CALENDAR = f"""
WITH cells AS (
    SELECT category, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
           CAST(isodow(transaction_date) >= 6 AS INT) AS is_weekend,
           CAST(hour(transaction_date) BETWEEN 9 AND 17 AS INT) AS is_business_hour,
           count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           coalesce(sum({AMOUNT}), 0) AS total_amount, avg({AMOUNT}) AS mean_amount
    FROM customer_transactions
    WHERE transaction_date IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY category, month_start) AS row_share
FROM cells
"""

HEAVY_CUSTOMERS = """
SELECT customer_id, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM customer_transactions WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY estimated_rows * 1000 >= total_rows
"""

PURCHASE_OUTLIER_FLAGS = f"""
WITH histories AS (
    SELECT customer_id, count(amount) AS amounts,
           if(min(amount) = max(amount), min(amount), avg(amount)) AS history_mean,
           stddev_samp(amount) * (min(amount) < max(amount))::INT AS history_std
    FROM (SELECT customer_id, {AMOUNT} AS amount FROM customer_transactions) GROUP BY customer_id
)
SELECT {_PURCHASE_COLUMNS}, delivered_at, coalesce(amounts, 0) AS history_count, history_mean, history_std,
       CASE WHEN {AMOUNT} IS NULL THEN 'no_amount'
            WHEN history_count < 7 THEN 'short_history'
            WHEN abs(transaction_amount - history_mean) > 3 * history_std THEN 'unusual'
            ELSE 'usual' END AS status
FROM incoming_transactions LEFT JOIN histories USING (customer_id)
"""
