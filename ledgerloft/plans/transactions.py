"""Queries that load, validate and summarize transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloft.customers import categories, history, loading, reports, screening
from ledgerloft.plans.run_times import RUN_AT
from ledgerloft.sources.datasets import read_dataset
from ledgerloft.sources.folders import new_work_folder
from ledgerloft.sources.tables import Table


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transaction history."""
    return read_dataset(spark, data_dir, "customer_transactions")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming transactions to be loaded."""
    return read_dataset(spark, data_dir, "incoming_transactions")


def copy_transactions(spark: SparkSession, data_dir: str) -> Table:
    """Create a transactions table seeded with the stored history, preserving its ids."""
    table = loading.transactions_table(spark, new_work_folder(spark, "transactions"))
    table.replace(read_transactions(spark, data_dir))
    return table


def append_transactions(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_AT
) -> DataFrame:
    """Append every incoming transaction with a new id and return the updated table."""
    table = copy_transactions(spark, data_dir)
    loading.append_purchases(table, read_delivery(spark, data_dir), loaded_at)
    return table.read()


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming transactions, then insert and return those not already in the table."""
    table = copy_transactions(spark, data_dir)
    return loading.merge_purchases(table, read_delivery(spark, data_dir))


def remove_reloaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the transactions table without duplicates from repeated loads and return its rows."""
    table = loading.transactions_table(spark, new_work_folder(spark, "transactions"))
    return table.replace(
        loading.drop_reloaded_purchases(read_transactions(spark, data_dir))
    ).rows


def flag_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming transactions whose amounts are outliers relative to the customer's history."""
    return screening.judge_purchases(
        read_delivery(spark, data_dir), read_transactions(spark, data_dir)
    )


def validate_incoming_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unexpected values, late arrivals and duplicates in each incoming batch."""
    return loading.check_delivery(read_delivery(spark, data_dir))


def check_store_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming categories with those in the feature store schema."""
    store = read_dataset(spark, data_dir, "feature_store")
    return categories.compare_with_store(read_delivery(spark, data_dir), store.columns)


def transaction_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday, month, hour, weekend flag and business-hour flag of every transaction."""
    timestamps = read_transactions(spark, data_dir).select(
        "transaction_id", "transaction_date"
    )
    return history.with_calendar_parts(timestamps).drop("transaction_date")


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated transaction's per-customer sequence number and days since the previous one."""
    return history.purchase_gaps(read_transactions(spark, data_dir))


def transaction_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics for each transaction over the customer's last 7 and 30 transactions."""
    return history.rolling_by_rows(read_transactions(spark, data_dir))


def transaction_rolling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics for each dated transaction over the customer's last 7 and 30 days."""
    return history.rolling_by_days(read_transactions(spark, data_dir))


def category_spend_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by category, month, weekend flag and business-hour flag."""
    return reports.spend_by_calendar(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount percentiles for each category."""
    return reports.amount_quantiles(read_transactions(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers per month and category, with totals."""
    return reports.active_customers(read_transactions(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (customers with at least 0.1% of all transactions), which distort z-scores."""
    return reports.heavy_hitter_customers(read_transactions(spark, data_dir))


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's percentile rank (0 to 1) by total spend."""
    return reports.spend_percentiles(read_transactions(spark, data_dir))
