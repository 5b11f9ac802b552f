"""DuckDB reference SQL for the customer queries. Feature groups are computed separately, then joined."""

from collections.abc import Sequence

from ledgerloft.plans.transactions_sql import AMOUNT

_CATEGORIES = ("clothing", "electronics", "entertainment", "grocery")
_ROLLING_COLUMNS = [
    f"rolling_{size}d_{name}_amount"
    for size in (7, 30)
    for name in ("mean", "std", "max")
]
_PROFILE_COLUMNS_BEFORE_CATEGORY = [
    *[f"{name}_transaction_amount" for name in ("avg", "std", "min", "max")],
    "transaction_count",
    "total_amount",
]
_PROFILE_COLUMNS_AFTER_CATEGORY = [
    "category_diversity",
    "customer_lifetime_days",
    "total_transactions",
    "weekend_transaction_ratio",
    "business_hour_ratio",
]


def _purchases_sql(source: str) -> str:
    return f"(SELECT *, {AMOUNT} AS amount FROM {source} WHERE customer_id IS NOT NULL)"


def _profile_sql(source: str, keys: str = "customer_id") -> str:
    return f"""
    WITH favourite AS (
        SELECT {keys}, category AS most_frequent_category FROM {_purchases_sql(source)}
        WHERE category IS NOT NULL GROUP BY {keys}, category
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, category) = 1
    )
    SELECT {keys}, avg(amount) AS avg_transaction_amount,
           stddev_samp(amount) AS std_transaction_amount, min(amount) AS min_transaction_amount,
           max(amount) AS max_transaction_amount, count(amount) AS transaction_count,
           coalesce(sum(amount), 0) AS total_amount, most_frequent_category,
           count(DISTINCT category) AS category_diversity,
           (epoch_us(max(transaction_date)) - epoch_us(min(transaction_date))) // 86400000000
               AS customer_lifetime_days,
           count(transaction_date) AS total_transactions,
           count(*) FILTER (isodow(transaction_date) >= 6) / count(*) AS weekend_transaction_ratio,
           count(*) FILTER (hour(transaction_date) BETWEEN 9 AND 17) / count(*)
               AS business_hour_ratio
    FROM {_purchases_sql(source)} LEFT JOIN favourite USING ({keys})
    GROUP BY {keys}, most_frequent_category"""


def _pivot_sql(source: str, categories: Sequence[str]) -> str:
    pivot_exprs = ", ".join(
        f"coalesce({function}(amount) FILTER (category = '{category}'), 0) AS {category}_{name}_amount"
        for name, function in (("count", "count"), ("mean", "avg"), ("sum", "sum"))
        for category in categories
    )
    return f"SELECT customer_id, {pivot_exprs} FROM {_purchases_sql(source)} GROUP BY customer_id"


def _latest_rolling_sql(source: str, ties: str) -> str:
    agg_specs = [
        (size, function)
        for size in (7, 30)
        for function in ("avg", "stddev_samp", "max")
    ]
    rolling_exprs = ", ".join(
        f"{function}(amount) OVER (PARTITION BY customer_id ORDER BY place"
        f" ROWS {size - 1} PRECEDING) AS {name}"
        for (size, function), name in zip(agg_specs, _ROLLING_COLUMNS, strict=True)
    )
    latest_exprs = ", ".join(
        f"arg_max({name}, place) FILTER ({name} IS NOT NULL) AS {name}"
        for name in _ROLLING_COLUMNS
    )
    return f"""
    WITH placed AS (
        SELECT customer_id, amount, row_number() OVER (
            PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, {ties} NULLS LAST) AS place
        FROM {_purchases_sql(source)}
    )
    SELECT customer_id, {latest_exprs}
    FROM (SELECT customer_id, place, {rolling_exprs} FROM placed) GROUP BY customer_id"""


def _frequency_sql(source: str) -> str:
    return f"""
    SELECT customer_id, count(gap) AS gap_count, avg(gap) AS avg_days_between_transactions
    FROM (SELECT customer_id, (epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER (
              PARTITION BY customer_id ORDER BY transaction_date NULLS LAST)) // 86400000000 AS gap
          FROM {_purchases_sql(source)})
    GROUP BY customer_id"""


def _feature_columns_sql(template: str, categories: Sequence[str]) -> str:
    """Build the ordered SELECT list of features, applying `template` to each numeric column."""
    pivot_columns = [
        f"{category}_{name}_amount"
        for name in ("count", "mean", "sum")
        for category in categories
    ]
    remaining_columns = [
        *_PROFILE_COLUMNS_AFTER_CATEGORY,
        *pivot_columns,
        *_ROLLING_COLUMNS,
        "avg_days_between_transactions",
    ]

    def format_columns(names: Sequence[str]) -> str:
        return ", ".join(f"{template.format(name)} AS {name}" for name in names)

    return f"customer_id, {format_columns(_PROFILE_COLUMNS_BEFORE_CATEGORY)}, most_frequent_category, {format_columns(remaining_columns)}"


def _unscaled_features_sql(
    source: str, categories: Sequence[str] = _CATEGORIES, ties: str = "transaction_id"
) -> str:
    return f"""
    SELECT {_feature_columns_sql("coalesce({0}, 0)", categories)}
    FROM ({_profile_sql(source)}) profile
    JOIN ({_pivot_sql(source, categories)}) by_category USING (customer_id)
    JOIN ({_latest_rolling_sql(source, ties)}) rolling USING (customer_id)
    JOIN ({_frequency_sql(source)}) frequency USING (customer_id)"""


def scaled_features_sql(
    source: str, categories: Sequence[str] = _CATEGORIES, ties: str = "transaction_id"
) -> str:
    """Build the SQL for the z-scored features of the purchases in `source`."""
    z_score = (
        "CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0"
        " ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END"
    )
    return f"SELECT {_feature_columns_sql(z_score, categories)} FROM ({_unscaled_features_sql(source, categories, ties)})"


def _scaling_statistics_sql(source: str) -> str:
    return f"""
    SELECT feature, count(*) AS customers, avg(value) AS mean_value,
           CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std_value,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale_value
    FROM (UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (customer_id, most_frequent_category)) AS DOUBLE)
                   FROM ({_unscaled_features_sql(source)}))
          ON COLUMNS(*) INTO NAME feature VALUE value)
    GROUP BY feature"""


_HISTORY = "customer_transactions"
_HISTORY_AND_DELIVERY = (
    "(FROM customer_transactions UNION ALL BY NAME FROM incoming_transactions)"
)
_LOADED_BY_JULY = (
    "(FROM customer_transactions WHERE created_at < TIMESTAMP '2024-07-01')"
)
_HISTORY_AS_OF_CUTOFFS = """(
    SELECT CAST(cutoff AS DATE) AS as_of, t.*
    FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) c(cutoff)
    JOIN customer_transactions t ON t.created_at < cutoff)"""
_SAVED_SCALER_TEMPLATE = (
    "({0} - coalesce((SELECT mean_value FROM saved WHERE feature = '{0}'), 0))"
    " / coalesce((SELECT scale_value FROM saved WHERE feature = '{0}'), 1)"
)

SPEND_PROFILES = _profile_sql(_HISTORY)
MONTHLY_PROFILES = _profile_sql(_HISTORY_AS_OF_CUTOFFS, "as_of, customer_id")
CATEGORY_PIVOT = _pivot_sql(_HISTORY, _CATEGORIES)
LATEST_ROLLING = _latest_rolling_sql(_HISTORY, "transaction_id")
PURCHASE_FREQUENCY = _frequency_sql(_HISTORY)
UNSCALED_FEATURES = _unscaled_features_sql(_HISTORY)
SCALED_FEATURES = scaled_features_sql(_HISTORY)
SCALING_STATISTICS = _scaling_statistics_sql(_HISTORY)

FEATURES_WITH_SAVED_SCALER = f"""
WITH saved AS MATERIALIZED ({_scaling_statistics_sql(_LOADED_BY_JULY)})
SELECT {_feature_columns_sql(_SAVED_SCALER_TEMPLATE, _CATEGORIES)} FROM ({UNSCALED_FEATURES})
"""

REFRESHED_PROFILES = f"""
SELECT p.*,
       CASE WHEN NOT EXISTS (FROM incoming_transactions i WHERE i.customer_id = p.customer_id)
                THEN 'kept'
            WHEN EXISTS (FROM customer_transactions t WHERE t.customer_id = p.customer_id)
                THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ({_profile_sql(_HISTORY_AND_DELIVERY)}) p
"""
