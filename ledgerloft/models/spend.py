"""Customer spend model: a random forest that predicts a customer's average purchase amount.

In the feature store, the features and label come from the same purchases (target leakage), so a
good fit does not imply predictive power. `forecast` trains the same forest on a label from a
later period than its features.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.customers.features import unscaled_features
from ledgerloft.customers.history import customer_purchases
from ledgerloft.functions.metrics import mean_squared_error, r_squared
from ledgerloft.functions.numbers import finite_or_zero
from ledgerloft.functions.times import time_literal
from ledgerloft.models.forest import Examples, Forest, ForestSettings
from ledgerloft.models.inputs import InputLayout
from ledgerloft.operators.holdout import with_split
from ledgerloft.reporting import log_message, log_list
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.schemas import require_columns
from ledgerloft.store.versions import get_latest_versions

SPEND_LABEL = "avg_transaction_amount"
SPEND_INPUTS = InputLayout(
    numeric=(
        "std_transaction_amount",
        "min_transaction_amount",
        "max_transaction_amount",
        "transaction_count",
        "rolling_7d_mean_amount",
        "rolling_7d_std_amount",
    ),
    category="most_frequent_category",
    prefix="MOST_FREQUENT_CATEGORY_",
)
SPEND_FOREST = ForestSettings()
TOP_FEATURES = 5


@dataclass(frozen=True)
class SpendTraining:
    """Training result: the model, all rows with their `split` and `prediction`, and test metrics."""

    forest: Forest
    scored: DataFrame
    test_mse: float
    test_r2: float


def build_labelled_features(
    store_df: DataFrame, layout: InputLayout = SPEND_INPUTS
) -> DataFrame:
    """Select the IDs, features and `label` from the feature store, filling missing numeric values with 0."""
    id_cols = ["feature_id", "customer_id", "created_at"]
    require_columns(store_df, [*id_cols, SPEND_LABEL, *layout.columns], "feature store")
    return store_df.select(
        *id_cols,
        layout.category,
        *[finite_or_zero(F.col(name)).alias(name) for name in layout.numeric],
        finite_or_zero(F.col(SPEND_LABEL)).alias("label"),
    )


def split_by_customer(df: DataFrame) -> DataFrame:
    """Hold out 20% of customers, keeping all versions of a customer in the same split."""
    return with_split(
        df, "customer_id", keys=materialize(df.select("customer_id").distinct())
    )


def fit(
    df: DataFrame,
    key: str = "feature_id",
    settings: ForestSettings = SPEND_FOREST,
    layout: InputLayout = SPEND_INPUTS,
) -> Forest:
    """Fit the forest on the training split, using category levels from all rows."""
    train_df = df.filter("split = 'train'")
    fitted_layout = layout.with_levels_of(df)
    return Forest.fit(
        Examples.of(train_df, fitted_layout, key, settings.pools_per_input), settings
    )


def train(
    store_df: DataFrame,
    model_path: str,
    settings: ForestSettings = SPEND_FOREST,
    layout: InputLayout = SPEND_INPUTS,
    by_customer: bool = False,
) -> SpendTraining:
    """Train, evaluate and save the spend model, holding out 20% of the rows or customers."""
    labelled_df = build_labelled_features(store_df, layout)
    if by_customer:
        return _train(
            split_by_customer(labelled_df), "customer_id", model_path, settings, layout
        )
    return _train(
        with_split(labelled_df, "feature_id"),
        "feature_id",
        model_path,
        settings,
        layout,
    )


def forecast(
    transactions: DataFrame,
    start: date,
    end: date,
    model_path: str,
    settings: ForestSettings = SPEND_FOREST,
) -> SpendTraining:
    """Train a model to predict the mean purchase amount, in dollars, over [`start`, `end`).

    Features use only transactions whose event time and load time are both before `start`.
    """
    event_time = F.col("transaction_date")
    cutoff = time_literal(start)
    is_history = (event_time < cutoff) & (F.col("created_at") < cutoff)
    labels_df = (
        customer_purchases(transactions.filter(event_time < time_literal(end)))
        .groupBy("customer_id")
        .agg(
            F.count_if(is_history).alias("history_rows"),
            F.avg(F.when(event_time >= cutoff, F.col("amount"))).alias("label"),
        )
        .filter("label IS NOT NULL")
    )
    features_df = unscaled_features(transactions.filter(is_history), categories=())
    labelled_df = features_df.select("customer_id", *SPEND_INPUTS.columns).join(
        labels_df, "customer_id"
    )
    labelled_df = with_split(materialize(labelled_df), "customer_id")
    return _train(labelled_df, "customer_id", model_path, settings, SPEND_INPUTS)


def score_customers(model_path: str, store_df: DataFrame) -> DataFrame:
    """Score each customer's latest features with the model saved at `model_path`."""
    forest = Forest.load(store_df.sparkSession, model_path)
    return forest.predict(
        get_latest_versions(build_labelled_features(store_df, forest.layout))
    ).select(
        "customer_id",
        "feature_id",
        "label",
        "prediction",
        (F.col("label") - F.col("prediction")).alias("residual"),
    )


def _train(
    df: DataFrame,
    key: str,
    model_path: str,
    settings: ForestSettings,
    layout: InputLayout,
) -> SpendTraining:
    forest = fit(df, key, settings, layout)
    forest.save(df.sparkSession, model_path)
    scored_df = materialize(forest.predict(df))
    label = F.col("label")
    prediction = F.col("prediction")
    test_df = scored_df.filter("split = 'test'")
    mse, r2 = test_df.agg(
        mean_squared_error(label, prediction), r_squared(label, prediction)
    ).first()
    log_message("test: mean squared error %.4f, R squared %.3f", mse, r2)
    top_features = forest.importances()[:TOP_FEATURES]
    log_list(
        "most important features",
        [f"{name}: {importance:.1%}" for name, importance in top_features],
    )
    return SpendTraining(forest, scored_df, mse, r2)
