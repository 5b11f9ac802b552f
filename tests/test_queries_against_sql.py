"""Tests for each SQL-expressible query against its reference SQL, on sample and edge-case data."""

import pytest

from ledgerloft.plans import (
    customers,
    customers_sql,
    listings,
    listings_sql,
    prices,
    prices_sql,
    spend,
    spend_sql,
    store,
    store_sql,
    transactions,
    transactions_sql,
)
from tests.compare import assert_matches_sql
from tests.support import values

SQL_BY_QUERY = {
    transactions.append_transactions: transactions_sql.APPENDED_TRANSACTIONS,
    transactions.merge_new_transactions: transactions_sql.MERGED_PURCHASES,
    transactions.remove_reloaded_transactions: transactions_sql.FIRST_LOADS,
    transactions.validate_incoming_transactions: transactions_sql.DELIVERY_QUALITY_METRICS,
    transactions.flag_unusual_purchases: transactions_sql.PURCHASE_OUTLIER_FLAGS,
    transactions.check_store_categories: transactions_sql.CATEGORY_STATUS,
    transactions.transaction_calendar_flags: transactions_sql.CALENDAR_FLAGS,
    transactions.transaction_gaps: transactions_sql.TRANSACTION_GAPS,
    transactions.transaction_rolling_stats: transactions_sql.ROLLING_BY_ROWS,
    transactions.transaction_rolling_days: transactions_sql.ROLLING_BY_DAYS,
    transactions.category_spend_by_calendar: transactions_sql.SPEND_BY_CALENDAR,
    transactions.approx_heavy_customers: transactions_sql.HEAVY_CUSTOMERS,
    customers.customer_spend_profile: customers_sql.SPEND_PROFILES,
    customers.refresh_customer_profiles: customers_sql.REFRESHED_PROFILES,
    customers.backfill_monthly_profiles: customers_sql.MONTHLY_PROFILES,
    customers.customer_category_pivot: customers_sql.CATEGORY_PIVOT,
    customers.customer_latest_rolling: customers_sql.LATEST_ROLLING,
    customers.customer_purchase_frequency: customers_sql.PURCHASE_FREQUENCY,
    customers.customer_features_unscaled: customers_sql.UNSCALED_FEATURES,
    customers.customer_features_scaled: customers_sql.SCALED_FEATURES,
    customers.feature_scaling_stats: customers_sql.SCALING_STATISTICS,
    customers.apply_saved_feature_scaler: customers_sql.FEATURES_WITH_SAVED_SCALER,
    store.load_and_publish_features: store_sql.DELIVERY_SNAPSHOT,
    store.widen_feature_store: store_sql.WIDENED_STORE,
    store.publish_named_customer_tables: store_sql.CUSTOMER_TOTALS_BY_RUN,
    store.compact_feature_store: store_sql.CHANGED_VERSIONS,
    store.upsert_current_features: store_sql.SERVED_FEATURES,
    store.retrieve_customer_features: store_sql.REQUESTED_CUSTOMER_VERSIONS,
    store.export_feature_store: store_sql.NUMBERED_VERSIONS,
    store.latest_customer_features: store_sql.LATEST_VERSIONS,
    store.point_in_time_features: store_sql.POINT_IN_TIME_VERSIONS,
    store.feature_version_history: store_sql.VALIDITY_PERIODS,
    store.feature_store_audit: store_sql.RUN_AUDIT,
    store.feature_drift_by_run: store_sql.RUN_DRIFT,
    store.feature_correlations: store_sql.FEATURE_CORRELATIONS,
    store.stale_feature_customers: store_sql.FEATURE_FRESHNESS,
    listings.preview_listings: listings_sql.FIRST_LISTINGS,
    listings.clean_listing_feeds: listings_sql.CLEAN_FEEDS,
    listings.validate_listing_values: listings_sql.UNPARSEABLE_VALUES,
    listings.listing_load_profile: listings_sql.COLUMN_PROFILE,
    listings.listing_training_set: listings_sql.TRAINING_SET,
    listings.price_filter_audit: listings_sql.PRICE_FILTER_OUTCOMES,
    listings.property_type_vocabulary: listings_sql.PROPERTY_TYPES,
    listings.listing_price_summary: listings_sql.PRICE_SUMMARY,
    prices.align_price_requests: prices_sql.ALIGNED_REQUESTS,
    prices.request_training_skew: prices_sql.REQUEST_SKEW,
    prices.price_baseline_metrics: prices_sql.GROUP_MEAN_ERRORS,
    spend.spend_training_matrix: spend_sql.TRAINING_MATRIX,
}

GENERATED_ID_BY_QUERY = {
    transactions.append_transactions: "transaction_id",
    transactions.merge_new_transactions: "transaction_id",
    store.load_and_publish_features: "feature_id",
    store.widen_feature_store: "feature_id",
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def assert_query_matches_sql(query, spark, data_dir):
    result = query(spark, data_dir)
    if query in GENERATED_ID_BY_QUERY:
        ids = values(result, GENERATED_ID_BY_QUERY[query])
        assert None not in ids
        assert len(set(ids)) == len(ids)
        result = result.drop(GENERATED_ID_BY_QUERY[query])
    assert_matches_sql(result, data_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_sample_data(query, spark, small_dir):
    assert_query_matches_sql(query, spark, small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_skew_handling(
    query, spark, odd_dir, as_if_large
):
    assert_query_matches_sql(query, spark, odd_dir)
