"""Z-score standardization using the population standard deviation.

MLlib's `StandardScaler` uses the sample standard deviation and works on vectors, not on named columns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.operators.reshaping import numeric_columns, stack_columns
from ledgerloft.sources.versions import VersionLog

# Relative tolerance within which differences are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12


class Statistics(NamedTuple):
    """Count, mean and population standard deviation of one column."""

    rows: int = 0
    mean: float = 0.0
    std: float = 0.0

    @property
    def scale(self) -> float:
        """The scaling divisor: the standard deviation, or 1 for a constant column."""
        return self.std or 1.0


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler whose per-column statistics are fitted once and applied to any DataFrame."""

    statistics: Mapping[str, Statistics]

    @classmethod
    def fit(cls, df: DataFrame, exclude: Sequence[str] = ()) -> "Scaler":
        """Fit a scaler on every numeric column not in `exclude`."""
        return cls.fit_values(
            df, {name: F.col(name) for name in numeric_columns(df, exclude)}
        )

    @classmethod
    def fit_values(cls, df: DataFrame, expressions: Mapping[str, Column]) -> "Scaler":
        """Fit a scaler on named expressions in a single pass over `df`."""
        columns = list(expressions)
        stats_rows = (
            stack_columns(df, expressions.values())
            .filter("value IS NOT NULL")
            .groupBy("place")
            .agg(
                F.count("*"),
                F.avg("value"),
                F.stddev_pop("value"),
                F.min("value"),
                F.max("value"),
            )
            .collect()
        )
        statistics = dict.fromkeys(columns, Statistics())
        for column_index, count, mean, std, min_value, max_value in stats_rows:
            if math.isclose(min_value, max_value, rel_tol=_ROUNDING_TOLERANCE):
                mean, std = min_value, 0.0
            statistics[columns[column_index]] = Statistics(count, mean, std)
        return cls(statistics)

    def scale(self, name: str, value: Column) -> Column:
        """Return the z-score of `value` using the statistics of column `name`."""
        stats = self.statistics[name]
        return (value - stats.mean) / stats.scale

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-scores."""
        return df.withColumns(
            {name: self.scale(name, F.col(name)) for name in self.statistics}
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Invert `transform`, converting z-scores back to their original units."""
        return df.withColumns(
            {
                name: F.col(name) * stats.scale + stats.mean
                for name, stats in self.statistics.items()
            }
        )

    def to_record(self) -> dict:
        """Return the statistics as a JSON-serializable dict."""
        return {name: stats._asdict() for name, stats in self.statistics.items()}

    @classmethod
    def from_record(cls, record: dict) -> "Scaler":
        """Deserialize a scaler from the output of `to_record`."""
        return cls({name: Statistics(**stats) for name, stats in record.items()})

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the statistics to the folder at `location`, superseding any previous version."""
        VersionLog(spark, location, "scaler").publish({"statistics": self.to_record()})

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Scaler":
        """Load the latest saved scaler from the folder at `location`."""
        return cls.from_record(
            VersionLog(spark, location, "scaler").read()["statistics"]
        )
