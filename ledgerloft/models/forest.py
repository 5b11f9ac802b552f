"""A random forest regressor, bundled with the feature metadata needed to score new rows."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.errors import TrainingDataError
from ledgerloft.functions.names import quoted
from ledgerloft.functions.numbers import clamp
from ledgerloft.models.inputs import InputLayout
from ledgerloft.operators.skew import repartition_for_parallelism, join_lookup
from ledgerloft.session import run_concurrently
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.schemas import require_columns
from ledgerloft.sources.versions import VersionLog

# Each task shuffles a histogram for every node of a sub-forest, so task count and task size both
# scale with the square root of the number of examples, until tasks reach this size.
_MAX_EXAMPLES_PER_TASK = 500_000
_FIRST_TASK_EXAMPLES = 5_000
# MLlib adds the partition index to the seed, so sub-forests with nearby seeds would share samples.
_SEED_SPACING = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at every split.

    MLlib leaves executors idle between tree levels. Since trees are independent, they are divided
    into `groves` sub-forests that are trained concurrently to improve executor utilization.

    `pools_per_input` is for data with many duplicate feature vectors. Rows with identical features
    are aggregated into at most that many weighted examples: no split can separate them, and split
    gain depends only on their count and mean. Every row still contributes, but bootstrap sampling
    draws pooled examples. If None, it draws individual rows.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    max_bins: int = 32
    seed: int = 42
    groves: int = 4
    pools_per_input: int | None = None


@dataclass(frozen=True)
class Examples:
    """Training data: `rows` has features, `label`, `weight` (source row count) and `lot` (key hash or bucket)."""

    rows: DataFrame
    layout: InputLayout
    count: int
    row_count: int
    label_range: tuple[float, float]

    @classmethod
    def of(
        cls, df: DataFrame, layout: InputLayout, key: str, pools_per_input: int | None
    ) -> "Examples":
        """Build examples from a DataFrame with the layout's columns, a finite `label` and an ID column `key`."""
        df = df.select(*layout.columns, F.xxhash64(key).alias("lot"), "label")
        if pools_per_input:
            df = materialize(_pool_examples(df, layout, pools_per_input))
        else:
            df = df.withColumns(
                {"weight": F.lit(1), "low": F.col("label"), "high": F.col("label")}
            )
        stats = df.agg(F.count("*"), F.sum("weight"), F.min("low"), F.max("high"))
        count, total_weight, min_label, max_label = stats.first()
        if not count:
            raise TrainingDataError("there are no rows to train on")
        return cls(df, layout, count, total_weight, (min_label, max_label))

    @property
    def tasks(self) -> int:
        """The number of training partitions. It depends only on the data, so the model is reproducible."""
        scaled_tasks = math.sqrt(self.count / _FIRST_TASK_EXAMPLES)
        return math.ceil(max(scaled_tasks, self.count / _MAX_EXAMPLES_PER_TASK))

    @contextmanager
    def vectors(self) -> Iterator[DataFrame]:
        """Yield the examples as cached MLlib vectors. A retried task gets the same rows in the same order."""
        partition_keys = [*self.layout.columns, "lot"]
        partitioned = self.rows.repartition(
            self.tasks, *partition_keys
        ).sortWithinPartitions(*partition_keys, "label")
        vectors = (
            self.layout.with_vector(partitioned, "_inputs")
            .select("_inputs", "label", "weight")
            .persist()
        )
        try:
            vectors.count()
            yield vectors
        finally:
            vectors.unpersist()


def _pool_examples(
    df: DataFrame, layout: InputLayout, pools_per_input: int
) -> DataFrame:
    # Unlike a sum of doubles, a decimal sum does not depend on row order.
    decimal_label = F.col("label").try_cast("decimal(28,12)")
    label_sum = F.when(
        F.count(decimal_label) == F.count("*"), F.try_sum(decimal_label).cast("double")
    )
    return df.groupBy(
        *layout.columns, F.pmod("lot", F.lit(pools_per_input)).alias("lot")
    ).agg(
        F.count("*").alias("weight"),
        F.coalesce(label_sum / F.count("*"), F.avg("label")).alias("label"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
    )


@dataclass(frozen=True)
class Forest:
    """Trained trees with their feature order, category levels and scaling, saved and loaded as a unit."""

    groves: Sequence[RandomForestRegressionModel]
    layout: InputLayout
    training_rows: int
    label_range: tuple[float, float]

    @classmethod
    def fit(cls, examples: Examples, settings: ForestSettings) -> "Forest":
        """Train the forest with MLlib. Each sub-forest is trained on all examples."""
        min_label, max_label = examples.label_range
        can_split = (
            min_label < max_label and examples.row_count >= 2 * settings.min_leaf_rows
        )
        # A leaf's weight is its source row count. Subtract half a row to allow for rounding error.
        min_leaf_fraction = (settings.min_leaf_rows - 0.5) / examples.row_count
        n_subforests = min(settings.groves, settings.trees)

        def fit_subforest(index: int) -> RandomForestRegressionModel:
            return RandomForestRegressor(
                featuresCol="_inputs",
                weightCol="weight",
                predictionCol=f"_grove_{index}",
                numTrees=len(range(index, settings.trees, n_subforests)),
                maxDepth=settings.max_depth if can_split else 0,
                maxBins=settings.max_bins,
                minWeightFractionPerNode=min_leaf_fraction if can_split else 0.0,
                featureSubsetStrategy="all",
                seed=settings.seed + index * _SEED_SPACING,
                cacheNodeIds=True,
                checkpointInterval=-1,
            ).fit(vectors)

        with examples.vectors() as vectors:
            subforests = run_concurrently(
                vectors.sparkSession, fit_subforest, range(n_subforests), n_subforests
            )
        return cls(
            subforests, examples.layout, examples.row_count, examples.label_range
        )

    @property
    def trees(self) -> int:
        """The total number of trees across all sub-forests."""
        return sum(model.getNumTrees for model in self.groves)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` to a batch or streaming DataFrame. It is null if any numeric feature is null."""
        require_columns(df, self.layout.columns, "rows to score")
        is_complete = sum(map(F.col, self.layout.numeric), F.lit(0.0)).isNotNull()
        scored = self.layout.with_vector(df, "_inputs")
        for model in self.groves:
            scored = model.transform(scored)
        mean = (
            sum(
                F.col(model.getPredictionCol()) * model.getNumTrees
                for model in self.groves
            )
            / self.trees
        )
        # The mean can fall outside the label range only through rounding error.
        prediction = F.when(is_complete, clamp(mean, *self.label_range))
        return scored.select(*map(quoted, df.columns), prediction.alias("prediction"))

    def predict_repeating(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but score each distinct feature vector once. For batch data with many duplicates."""
        columns = self.layout.columns
        require_columns(df, columns, "rows to score")
        distinct_features = repartition_for_parallelism(
            df.select(*columns).distinct(), *columns
        )
        return join_lookup(
            df, materialize(self.predict(distinct_features)), columns, match_nulls=True
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's share of the squared-error reduction, highest first, with ties broken by name."""
        totals = sum(
            model.featureImportances.toArray() * model.getNumTrees
            for model in self.groves
        )
        normalized = (totals / (totals.sum() or 1.0)).tolist()
        return sorted(
            zip(self.layout.names, normalized, strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )

    def save(self, spark: SparkSession, location: str, run: str | None = None) -> None:
        """Save the model, replacing any previous version, which stays usable until the save completes."""
        versions = VersionLog(spark, location, "model")
        models_by_part = {versions.new_part(): model for model in self.groves}

        def save_subforest(part: str) -> None:
            models_by_part[part].write().session(spark).save(
                f"{versions.location}/{part}"
            )

        run_concurrently(spark, save_subforest, models_by_part, len(models_by_part))
        versions.publish(
            {
                "groves": list(models_by_part),
                "layout": self.layout.to_record(),
                "training_rows": self.training_rows,
                "label_range": self.label_range,
                "run": run,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Forest":
        """Load the latest model saved at `location`. Raises `NothingSavedError` if there is none."""
        versions = VersionLog(spark, location, "model")
        record = versions.read()

        def load_subforest(part: str) -> RandomForestRegressionModel:
            return (
                RandomForestRegressionModel.read()
                .session(spark)
                .load(f"{versions.location}/{part}")
            )

        return cls(
            run_concurrently(
                spark, load_subforest, record["groves"], len(record["groves"])
            ),
            InputLayout.from_record(record["layout"]),
            record["training_rows"],
            tuple(record["label_range"]),
        )

    @staticmethod
    def saved_run(spark: SparkSession, location: str) -> str | None:
        """Return the name of the run that saved the model at `location`, if any."""
        versions = VersionLog(spark, location, "model")
        return versions.read()["run"] if versions.current() else None
