"""DuckDB SQL equivalents of the feature store queries. Generated ids are omitted."""

from ledgerloft.plans.customers_sql import scaled_features_sql

_ORDER_BY_NEWEST = "ORDER BY created_at DESC, feature_id DESC"
_HISTORY_WINDOW = (
    "history AS (PARTITION BY customer_id ORDER BY created_at, feature_id)"
)
_CATEGORIES_WITH_TRAVEL = (
    "clothing",
    "electronics",
    "entertainment",
    "grocery",
    "travel",
)

_FEATURE_VALUES = """
SELECT created_at, customer_id, feature, CASE WHEN isfinite(number) THEN number END AS value
FROM feature_store UNPIVOT INCLUDE NULLS (number FOR feature IN (
    COLUMNS(* EXCLUDE (feature_id, customer_id, most_frequent_category, created_at))))
"""

DELIVERY_SNAPSHOT = f"""
SELECT f.*, TIMESTAMP '2025-02-01' AS created_at,
       1 + (SELECT count(*) FROM feature_store s WHERE s.customer_id = f.customer_id) AS versions
FROM ({scaled_features_sql("incoming_transactions", ties="amount")}) f
"""

WIDENED_STORE = f"""
SELECT * EXCLUDE (created_at), created_at
FROM (SELECT * EXCLUDE (feature_id) FROM feature_store
      UNION ALL BY NAME
      SELECT *, TIMESTAMP '2025-02-01' AS created_at
      FROM ({scaled_features_sql("customer_transactions", _CATEGORIES_WITH_TRAVEL)}))
"""

CHANGED_VERSIONS = f"""
SELECT * EXCLUDE (features)
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (feature_id, customer_id, created_at))) AS features
      FROM feature_store)
WINDOW {_HISTORY_WINDOW}
QUALIFY features IS DISTINCT FROM lag(features) OVER history
"""

SERVED_FEATURES = f"""
SELECT *, CASE WHEN created_at < TIMESTAMP '2023-09-01' THEN 'kept'
               WHEN min(created_at) OVER (PARTITION BY customer_id) < TIMESTAMP '2023-09-01'
                   THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM feature_store
QUALIFY row_number() OVER (PARTITION BY customer_id {_ORDER_BY_NEWEST}) = 1
"""

NUMBERED_VERSIONS = f"SELECT row_number() OVER ({_ORDER_BY_NEWEST}) AS row_position, * FROM feature_store"

REQUESTED_CUSTOMER_VERSIONS = f"""
{NUMBERED_VERSIONS}
WHERE customer_id IN (SELECT customer_id FROM feature_lookups) OR NOT EXISTS (FROM feature_lookups)
"""

LATEST_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions FROM feature_store
QUALIFY row_number() OVER (PARTITION BY customer_id {_ORDER_BY_NEWEST}) = 1
"""

POINT_IN_TIME_VERSIONS = f"""
SELECT l.*, s.* EXCLUDE (customer_id),
       (epoch_us(asked_at) - epoch_us(created_at)) // 86400000000 AS age_days
FROM (SELECT DISTINCT * FROM feature_lookups) l
LEFT JOIN feature_store s ON l.customer_id = s.customer_id AND s.created_at <= l.asked_at
QUALIFY row_number() OVER (PARTITION BY lookup_id {_ORDER_BY_NEWEST}) = 1
"""

VALIDITY_PERIODS = f"""
SELECT feature_id, customer_id, row_number() OVER history AS version_no, created_at AS valid_from,
       lead(created_at) OVER history AS valid_to,
       amount - lag(amount) OVER history AS avg_amount_change,
       row_number() OVER history > 1
           AND most_frequent_category IS DISTINCT FROM lag(most_frequent_category) OVER history
           AS category_changed
FROM (SELECT *, CASE WHEN isfinite(avg_transaction_amount) THEN avg_transaction_amount END AS amount
      FROM feature_store)
WINDOW {_HISTORY_WINDOW}
"""

RUN_AUDIT = f"""
SELECT created_at, feature, count(*) AS row_count,
       count(*) - count(DISTINCT customer_id) AS repeated_customers,
       count(*) - count(value) AS missing_values,
       min(value) AS min_value, max(value) AS max_value, stddev_pop(value) AS std_value,
       coalesce(max(abs(value)) = 0
                OR abs(avg(value)) <= 0.001 AND abs(stddev_pop(value) - 1) <= 0.001, false)
           AS standardized
FROM ({_FEATURE_VALUES}) GROUP BY created_at, feature
"""

RUN_DRIFT = f"""
WITH shares AS (
    SELECT created_at, feature, bin,
           (count(*) FILTER (bin = CASE WHEN value IS NULL THEN 3
                                        ELSE least(greatest(floor(value), -3), 2) END) + 0.5)
               / (count(*) + 3.5) AS p
    FROM (SELECT *, unnest(range(-3, 4)) AS bin FROM ({_FEATURE_VALUES}))
    GROUP BY created_at, feature, bin
), steps AS (
    SELECT *, lag(created_at) OVER runs AS previous_run, lag(p) OVER runs AS q
    FROM shares WINDOW runs AS (PARTITION BY feature, bin ORDER BY created_at)
)
SELECT created_at, feature, previous_run, sum((p - q) * ln(p / q)) AS stability_index
FROM steps WHERE previous_run IS NOT NULL GROUP BY ALL
"""

FEATURE_FRESHNESS = """
WITH counted AS (
    SELECT customer_id, features_at, max(created_at) AS last_loaded_at,
           count(created_at) FILTER (features_at IS NULL OR created_at > features_at) AS pending_rows
    FROM (SELECT customer_id, max(created_at) AS features_at FROM feature_store GROUP BY ALL) s
    FULL JOIN (FROM customer_transactions WHERE customer_id IS NOT NULL) t USING (customer_id)
    GROUP BY customer_id, features_at
)
SELECT *, CASE WHEN features_at IS NULL THEN 'missing'
               WHEN pending_rows > 0 THEN 'stale' ELSE 'current' END AS status
FROM counted
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT customer_id, feature, CASE WHEN isfinite(number) THEN number END AS value
    FROM (FROM feature_store QUALIFY row_number() OVER (PARTITION BY customer_id {_ORDER_BY_NEWEST}) = 1)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (
        COLUMNS(* EXCLUDE (feature_id, customer_id, most_frequent_category, created_at))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS customers,
       CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.feature < b.feature
GROUP BY ALL
"""

CUSTOMER_TOTALS_BY_RUN = f"""
WITH purchases AS (
    SELECT run_no, customer_id, count(*) AS transaction_rows,
           sum(transaction_amount) FILTER (isfinite(transaction_amount)) AS stored_amount
    FROM (SELECT unnest([0, 1, 2]) AS run_no, customer_id, transaction_amount FROM customer_transactions
          UNION ALL
          SELECT unnest([1, 2, 2]), customer_id, transaction_amount FROM incoming_transactions)
    WHERE customer_id IS NOT NULL GROUP BY ALL
), features AS (
    SELECT run_no, customer_id, count(*) AS versions, max(created_at) AS features_at,
           first(avg_transaction_amount {_ORDER_BY_NEWEST}) AS avg_transaction_amount
    FROM (SELECT unnest([0, 1, 2]) AS run_no, * FROM feature_store
          UNION ALL BY NAME
          SELECT unnest([1, 2, 2]) AS run_no, customer_id, avg_transaction_amount,
                 unnest(['2025-02-01', '2025-02-01', '2025-02-02']::TIMESTAMP[]) AS created_at
          FROM ({scaled_features_sql("incoming_transactions", ties="amount")}))
    GROUP BY ALL
)
SELECT run_no, customer_id, coalesce(transaction_rows, 0) AS transaction_rows,
       coalesce(stored_amount, 0) AS stored_amount, coalesce(versions, 0) AS versions,
       features_at, avg_transaction_amount
FROM purchases FULL JOIN features USING (run_no, customer_id)
"""
