"""Feature encoding and vector assembly shared by training and scoring."""

import dataclasses
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.functions.names import alias_columns
from ledgerloft.operators.scaling import Scaler
from ledgerloft.sources.versions import VersionLog


@dataclass(frozen=True)
class InputLayout:
    """Feature layout: numeric columns, then a one-hot encoded column, optionally standardized.

    No category level is dropped. Null and unseen categories are encoded as all zeros.
    """

    numeric: Sequence[str]
    category: str
    prefix: str
    levels: Sequence[str] = ()
    scaler: Scaler | None = None

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        return [*self.numeric, self.category]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*self.numeric, *[self.prefix + level for level in self.levels]]

    def with_levels_of(self, df: DataFrame) -> "InputLayout":
        """Return a copy whose levels are the distinct categories in `df`, sorted by code point."""
        levels_df = df.select(self.category).dropna().distinct()
        return dataclasses.replace(
            self, levels=sorted(level for (level,) in levels_df.collect())
        )

    def with_scaling_of(self, df: DataFrame) -> "InputLayout":
        """Return a copy with a scaler fitted on `df` for all features, including one-hot indicators."""
        return dataclasses.replace(self, scaler=Scaler.fit_values(df, self.values()))

    def values(self) -> dict[str, Column]:
        """Return the unscaled feature expressions, keyed by name."""
        indicators = [F.col(self.category).eqNullSafe(level) for level in self.levels]
        columns = [*map(F.col, self.numeric), *indicators]
        return {
            name: column.cast("double")
            for name, column in zip(self.names, columns, strict=True)
        }

    def raw_array(self) -> Column:
        """Return the unscaled features as an array column."""
        zero = F.lit(0.0)
        num_levels = len(self.levels)
        index = self._level_number()
        indicators = F.concat(
            F.array_repeat(zero, index), F.lit([1.0]), F.array_repeat(zero, num_levels)
        )
        return F.concat(
            F.array(*self.numeric).cast("array<double>"),
            F.slice(indicators, 1, num_levels),
        )

    def array(self) -> Column:
        """Return the features as an array column, scaled if the layout has a scaler."""
        if self.scaler is None:
            return self.raw_array()
        return F.array(
            *[self.scaler.scale(name, value) for name, value in self.values().items()]
        )

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an MLlib feature vector, filling nulls with 0. The vector is sparse unless scaled."""
        if self.scaler or not self.levels:
            features = self.array()
            filled = [
                F.coalesce(features[index], F.lit(0.0))
                for index in range(len(self.names))
            ]
            return df.withColumn(output_col, array_to_vector(F.array(*filled)))
        numeric_cols = {
            f"_{column}": F.coalesce(column, F.lit(0.0)) for column in self.numeric
        }
        # OneHotEncoder reads the category count from this metadata and drops the last category.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.levels) + 1}}
        df = df.select(
            "*",
            *alias_columns(numeric_cols),
            self._level_number().alias("_level", metadata=metadata),
        )
        df = (
            OneHotEncoder(inputCol="_level", outputCol="_indicators")
            .fit(df)
            .transform(df)
        )
        df = VectorAssembler(
            inputCols=[*numeric_cols, "_indicators"], outputCol=output_col
        ).transform(df)
        return df.drop(*numeric_cols, "_level", "_indicators")

    def to_record(self) -> dict:
        """Serialize the layout to a JSON-compatible dict."""
        return {
            "names": self.names,
            "numeric": list(self.numeric),
            "category": self.category,
            "prefix": self.prefix,
            "levels": list(self.levels),
            "scaler": self.scaler and self.scaler.to_record(),
        }

    @classmethod
    def from_record(cls, record: dict) -> "InputLayout":
        """Deserialize a layout from the output of `to_record`."""
        scaler = record["scaler"] and Scaler.from_record(record["scaler"])
        return cls(
            record["numeric"],
            record["category"],
            record["prefix"],
            record["levels"],
            scaler,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature names, levels and scaler to `path`, replacing any previous layout."""
        VersionLog(spark, path, "input layout").publish(self.to_record())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InputLayout":
        """Load the latest layout saved at `path`."""
        return cls.from_record(VersionLog(spark, path, "input layout").read())

    def _level_number(self) -> Column:
        """Return the zero-based level index, or `len(levels)` for a null or unseen category."""
        levels = F.from_json(F.lit(json.dumps(list(self.levels))), "array<string>")
        position = F.coalesce(F.array_position(levels, F.col(self.category)), F.lit(0))
        return F.pmod(position - 1, F.lit(len(self.levels) + 1)).cast("int")
