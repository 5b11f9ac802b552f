"""Run vectorized Arrow UDFs on Spark's Python workers in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ledgerloft
from ledgerloft.sources.folders import Folder, new_step_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch's output can be four times the size of its input.
BATCH_BYTES = 2 << 20
# Vectorized code uses tens of bytes of memory per byte of text, so batches are processed in chunks.
CHUNK_LENGTH = 1 << 18
ARCHIVE_NAME = f"ledgerloft-{ledgerloft.__version__}.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and reduce the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    package_dir = Path(ledgerloft.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    # Create the folder outside any `short_lived_steps` scope, as executors that start later need the archive.
    location = Context().run(new_step_folder, spark)
    Folder(spark, location).create_bytes(ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{location}/{ARCHIVE_NAME}")


def iter_chunks(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about `CHUNK_LENGTH` bytes or items, without splitting any text or list.

    Unused memory is released to the OS afterwards, as a reused worker would otherwise retain it.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // CHUNK_LENGTH
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    yield from (slice(start, stop) for start, stop in pairwise(boundaries))
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def arrow_udf_columns(
    spark: SparkSession, func: Callable, schema_ddl: str, *inputs: Column
) -> dict[str, Column]:
    """Return the columns declared in `schema_ddl`, computed by `func` in a single Arrow UDF.

    `func` receives one Arrow array per input, chunked by the value lengths of the first input, and
    returns one array or list per output field.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        output_chunks = []
        for chunk in iter_chunks(arrays[0]):
            results = func(*(array[chunk] for array in arrays))
            columns = [
                pa.array(result, field.type)
                for result, field in zip(results, arrow_fields, strict=True)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(columns, fields=arrow_fields)
            )
        return pa.concat_arrays(output_chunks)

    result = F.arrow_udf(apply_in_chunks, schema)(*inputs)
    return {name: result[name] for name in schema.names}


def with_arrow_udf_columns(
    df: DataFrame, func: Callable, schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns from `arrow_udf_columns` to `df`. Only `inputs` are serialized to Python."""
    return df.withColumns(arrow_udf_columns(df.sparkSession, func, schema_ddl, *inputs))
