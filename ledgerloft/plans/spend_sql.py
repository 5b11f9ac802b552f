"""DuckDB SQL equivalents of the spend model queries that have exact results."""

from ledgerloft.plans.listings_sql import finite_sql

TRAINING_MATRIX = f"""
SELECT feature_id, coalesce({finite_sql("avg_transaction_amount")}, 0) AS label,
       [coalesce({finite_sql("number")}, 0) FOR number IN [
           std_transaction_amount, min_transaction_amount, max_transaction_amount,
           transaction_count, rolling_7d_mean_amount, rolling_7d_std_amount]]
       || [CAST(known IS NOT DISTINCT FROM most_frequent_category AS DOUBLE) FOR known IN levels]
           AS features
FROM (SELECT *, (SELECT coalesce(list_sort(list(DISTINCT most_frequent_category)), [])
                 FROM feature_store WHERE most_frequent_category IS NOT NULL) AS levels
      FROM feature_store)
"""
