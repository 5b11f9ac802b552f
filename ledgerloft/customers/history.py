"""Per-transaction features: calendar fields, purchase gaps and rolling statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.moments import Summary
from ledgerloft.functions.numbers import finite
from ledgerloft.functions.times import is_business_hour, is_weekend, whole_days
from ledgerloft.operators.slicing import Slices, slice_groups
from ledgerloft.operators.trailing import with_trailing_summaries

# Rolling window sizes. Stored column names say `7d` and `30d`, but those windows count rows.
ROLLING_SIZES = (7, 30)


def rolling_feature_name(size: int, statistic: str) -> str:
    """Return the feature name for a rolling 'mean', 'std' or 'max'."""
    return f"rolling_{size}d_{statistic}_amount"


def finite_amount() -> Column:
    """Return the transaction amount, or null if it is not finite."""
    return finite(F.col("transaction_amount"))


def customer_purchases(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null customer id and add `amount`, which is null unless finite."""
    return transactions.filter("customer_id IS NOT NULL").withColumn(
        "amount", finite_amount()
    )


def order_purchases_by_time(
    transactions: DataFrame,
    extra_columns: Sequence[str] = (),
    lookback: int = 0,
    ties_by_amount: bool = False,
    dated_only: bool = False,
) -> Slices:
    """Order each customer's purchases by date (nulls last) and then id, retaining `extra_columns`.

    Ids generated within a single load have no meaningful order. `ties_by_amount` breaks ties by
    amount (nulls last) before id, which makes results independent of the ids.
    """
    sort_keys, null_flags = [], {}
    for name in (
        ["transaction_date", "amount"] if ties_by_amount else ["transaction_date"]
    ):
        null_flags[f"_no_{name}"] = F.col(name).isNull()
        sort_keys += [f"_no_{name}", name]
    purchases = customer_purchases(transactions)
    if dated_only:
        purchases = purchases.filter("transaction_date IS NOT NULL")
    df = purchases.select(
        "transaction_id", "customer_id", "transaction_date", *extra_columns
    ).withColumns(null_flags)
    return slice_groups(
        df,
        ["customer_id"],
        [*sort_keys, "transaction_id"],
        lookback,
        transactions.count(),
    )


def with_calendar_parts(transactions: DataFrame) -> DataFrame:
    """Add the weekday (0 for Monday), month and hour, and the weekend and business-hour flags."""
    transaction_date = F.col("transaction_date")
    return transactions.withColumns(
        {
            "day_of_week": F.weekday(transaction_date),
            "month_of_year": F.month(transaction_date),
            "hour_of_day": F.hour(transaction_date),
            "is_weekend": is_weekend(transaction_date),
            "is_business_hour": is_business_hour(transaction_date),
        }
    )


def purchase_gaps(transactions: DataFrame) -> DataFrame:
    """Number each customer's dated transactions and compute the whole days since the previous one."""
    history = order_purchases_by_time(transactions, dated_only=True)
    previous_date = F.lag("transaction_date").over(history.window)
    lagged_df = history.with_columns({"previous_date": previous_date}, before=1)
    return history.with_running(lagged_df, sums={"sequence_no": F.lit(1)}).select(
        "transaction_id",
        "customer_id",
        "sequence_no",
        "previous_date",
        whole_days(F.col("previous_date"), F.col("transaction_date")).alias("gap_days"),
    )


def rolling_by_rows(
    transactions: DataFrame, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Compute the rolling mean, sample stddev and max amount over each customer's last `size` rows.

    Rows with a null or non-finite amount count toward the window size but contribute no value.
    """
    history = order_purchases_by_time(transactions, ["amount"], max(sizes))
    columns = {
        rolling_feature_name(size, statistic): agg_func("amount").over(
            history.window.rowsBetween(1 - size, 0)
        )
        for size in sizes
        for statistic, agg_func in (
            ("mean", F.avg),
            ("std", F.stddev_samp),
            ("max", F.max),
        )
    }
    rolling_df = history.with_columns(columns, before=max(sizes) - 1)
    return rolling_df.select("transaction_id", "customer_id", *columns)


def rolling_by_days(
    transactions: DataFrame, window_days: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Compute the count, mean, sample stddev and max of each customer's amounts over trailing N-day windows."""
    dated_df = customer_purchases(transactions).filter("transaction_date IS NOT NULL")
    windows = {f"last_{days}_days": days for days in window_days}
    rolling_df = with_trailing_summaries(
        dated_df.select("transaction_id", "customer_id", "transaction_date", "amount"),
        key="customer_id",
        time="transaction_date",
        value="amount",
        spans=windows,
    )
    columns = []
    for name in windows:
        frame_stats = Summary.unpack(name)
        columns += [
            frame_stats.count.alias(f"{name}_count"),
            frame_stats.mean.alias(f"{name}_mean"),
            frame_stats.sample_std.alias(f"{name}_std"),
            frame_stats.high.alias(f"{name}_max"),
        ]
    return rolling_df.select("transaction_id", "customer_id", *columns)
