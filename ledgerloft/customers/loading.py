"""Load incoming purchases into the transactions table and remove duplicates caused by reloads."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.customers.categories import CATEGORIES
from ledgerloft.customers.history import finite_amount
from ledgerloft.errors import LedgerloftError
from ledgerloft.functions.numbers import flag, nan_to_null
from ledgerloft.functions.times import exceeds_hours, time_literal
from ledgerloft.operators.matching import filter_by_keys
from ledgerloft.operators.reshaping import union_all
from ledgerloft.operators.skew import join_lookup
from ledgerloft.reporting import log_message
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.schemas import (
    DELIVERED_PURCHASES_SCHEMA,
    PURCHASES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    require_schema,
)
from ledgerloft.sources.tables import BatchId, Table, WriteResult

LATE_AFTER_HOURS = 48

_LOAD_STEP = "load step"


def transactions_table(spark: SparkSession, location: str) -> Table:
    """Return the transactions table at the given path or catalog name."""
    return Table(spark, location, id_column="transaction_id")


def append_purchases(
    table: Table,
    purchases: DataFrame,
    loaded_at: datetime | None = None,
    *batch_ids: BatchId,
) -> WriteResult:
    """Append every purchase with a new id and a load timestamp, which defaults to now.

    Not idempotent without a batch id: calling it twice stores the purchases twice.
    """
    require_schema(purchases, PURCHASES_SCHEMA, "purchases")
    table.create_if_missing(TRANSACTIONS_SCHEMA)
    created_at = time_literal(loaded_at) if loaded_at else F.localtimestamp()
    append_df = _nullify_nan_amounts(purchases).select(
        *PURCHASES_SCHEMA.names, created_at.alias("created_at")
    )
    write_result = table.append(append_df, *batch_ids)
    log_message("appended %d purchases to %s", write_result.count, table.location)
    return write_result


def load_batches(table: Table, incoming_df: DataFrame, max_steps: int = 4) -> int:
    """Load each batch (rows sharing a `delivered_at`) exactly once and return the number of rows added.

    Pending batches are committed oldest first, in at most `max_steps` steps of whole batches. More
    steps lose less work on failure, while fewer steps need fewer input scans. A ledger table maps
    each batch to its step, and the target table records each step number along with that step's rows.
    """
    require_schema(incoming_df, DELIVERED_PURCHASES_SCHEMA, "delivery")
    ledger = Table(table.spark, f"{table.location}/ledger")
    last_step = table.last_batch(_LOAD_STEP)
    delivered_at = F.col("delivered_at")
    step = F.col("step")
    pending_df = incoming_df.select(delivered_at).distinct()
    committed_dfs = []
    if ledger.exists():
        committed_dfs.append(ledger.read().filter(step <= last_step))
        pending_df = pending_df.join(committed_dfs[0], "delivered_at", "left_anti")
    pending_df = materialize(pending_df)
    batch_count, non_null_count = pending_df.agg(
        F.count("*"), F.count(delivered_at)
    ).first()
    if non_null_count < batch_count:
        raise LedgerloftError("delivered_at must be set")
    table.create_if_missing(TRANSACTIONS_SCHEMA)
    rows_added = 0
    if batch_count:
        start_offsets = range(0, batch_count, math.ceil(batch_count / max_steps))
        percentiles = [(offset + 0.5) / batch_count for offset in start_offsets]
        (start_times,) = pending_df.agg(
            F.percentile_approx(delivered_at, percentiles)
        ).first()
        step_expr = (
            last_step
            + sum(
                flag(delivered_at >= time_literal(start)) for start in start_times[1:]
            )
            + F.lit(1)
        )
        ledger_df = ledger.replace(
            union_all([*committed_dfs, pending_df.withColumn("step", step_expr)])
        ).rows
        for step_id in range(last_step + 1, last_step + 1 + len(start_times)):
            step_df = filter_by_keys(
                _nullify_nan_amounts(incoming_df),
                ledger_df.filter(step == step_id),
                ["delivered_at"],
            )
            append_df = step_df.select(
                *PURCHASES_SCHEMA.names, delivered_at.alias("created_at")
            )
            rows_added += table.append(append_df, BatchId(_LOAD_STEP, step_id)).count
    log_message(
        "loaded %d new batches, %d rows, into %s",
        batch_count,
        rows_added,
        table.location,
    )
    return rows_added


def merge_purchases(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Deduplicate incoming purchases and insert those not in the table, using null-safe equality.

    Returns the inserted rows as stored, with their number of occurrences in the input as `copies`.
    """
    require_schema(incoming_df, DELIVERED_PURCHASES_SCHEMA, "delivery")
    table.create_if_missing(TRANSACTIONS_SCHEMA)
    deduped_df = materialize(
        _nullify_nan_amounts(incoming_df)
        .groupBy(*PURCHASES_SCHEMA.names)
        .agg(F.min("delivered_at").alias("created_at"), F.count("*").alias("copies"))
    )
    # The table is much larger than the input, so first reduce it to the incoming purchases:
    # push a date filter down to the scan, then semi-join for exact matches.
    transaction_date = F.col("transaction_date")
    (min_date,) = deduped_df.agg(F.min(transaction_date)).first()
    recent_df = table.read().filter(
        transaction_date.isNull()
        | (transaction_date >= time_literal(min_date or datetime.max))
    )
    existing_df = _join_purchases(
        _nullify_nan_amounts(recent_df).select(*PURCHASES_SCHEMA.names),
        deduped_df,
        "left_semi",
    ).distinct()
    write_result = table.append(
        _join_purchases(deduped_df, existing_df, "left_anti").drop("copies")
    )
    log_message("merged %d new purchases into %s", write_result.count, table.location)
    return _join_purchases(write_result.rows, deduped_df.drop("created_at"), "inner")


def drop_reloaded_purchases(transactions: DataFrame) -> DataFrame:
    """Deduplicate purchases across loads, keeping all rows from each purchase's earliest load."""
    normalized_df = _nullify_nan_amounts(
        transactions.withColumn("_stored_amount", F.col("transaction_amount"))
    )
    reloaded_df = materialize(
        normalized_df.groupBy(*PURCHASES_SCHEMA.names)
        .agg(
            F.min("created_at").alias("_first_load"),
            F.max("created_at").alias("_last_load"),
        )
        .filter("_first_load < _last_load")
        .drop("_last_load")
    )
    return (
        _join_purchases(normalized_df, reloaded_df, "left")
        .filter("_first_load IS NULL OR created_at = _first_load")
        .withColumn("transaction_amount", F.col("_stored_amount"))
        .select(*transactions.columns)
    )


def check_delivery(
    incoming_df: DataFrame, categories: tuple[str, ...] = CATEGORIES
) -> DataFrame:
    """Count missing or unexpected values, late rows and duplicates per batch. Raises on a schema mismatch."""
    require_schema(incoming_df, DELIVERED_PURCHASES_SCHEMA, "delivery")
    transaction_date = F.col("transaction_date")
    category = F.col("category")
    quality_checks = {
        "null_customers": F.col("customer_id").isNull(),
        "null_dates": transaction_date.isNull(),
        "missing_amounts": finite_amount().isNull(),
        "negative_amounts": finite_amount() < 0,
        "null_categories": category.isNull(),
        "unknown_categories": ~category.isin(*categories),
        "late_rows": exceeds_hours(
            transaction_date, F.col("delivered_at"), LATE_AFTER_HOURS
        ),
    }
    occurrences = F.col("count")
    return (
        _nullify_nan_amounts(incoming_df)
        .groupBy(*DELIVERED_PURCHASES_SCHEMA.names)
        .count()
        .groupBy("delivered_at")
        .agg(
            F.sum(occurrences).alias("row_count"),
            *[
                F.sum(F.when(failed, occurrences).otherwise(0)).alias(name)
                for name, failed in quality_checks.items()
            ],
            F.sum(occurrences - 1).alias("repeated_rows"),
        )
    )


def _nullify_nan_amounts(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(
        "transaction_amount", nan_to_null(F.col("transaction_amount"))
    )


def _join_purchases(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    return join_lookup(df, lookup_df, PURCHASES_SCHEMA.names, how, match_nulls=True)
