"""Helpers for reading input datasets and creating small DataFrames from local values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloft.sources import catalog
from ledgerloft.sources.tables import Table


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_input(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table or, if `location` contains a slash, a table folder or plain Parquet."""
    is_table_name = catalog.is_table_name(location)
    table = Table(
        spark,
        catalog.get_table_location(spark, location) if is_table_name else location,
    )
    if table.exists():
        return table.read()
    return spark.table(location) if is_table_name else spark.read.parquet(location)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
