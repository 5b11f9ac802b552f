"""Input schema definitions and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerloft.errors import SchemaMismatchError


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PURCHASE_COLUMNS = {
    "customer_id": StringType(),
    "transaction_date": TimestampNTZType(),
    "transaction_amount": DoubleType(),
    "category": StringType(),
}

PURCHASES_SCHEMA = build_schema(**_PURCHASE_COLUMNS)
DELIVERED_PURCHASES_SCHEMA = build_schema(
    **_PURCHASE_COLUMNS, delivered_at=TimestampNTZType()
)
TRANSACTIONS_SCHEMA = build_schema(
    transaction_id=LongType(), **_PURCHASE_COLUMNS, created_at=TimestampNTZType()
)
FEATURE_LOOKUPS_SCHEMA = build_schema(
    lookup_id=LongType(), customer_id=StringType(), asked_at=TimestampNTZType()
)
DELIVERED_FILES_SCHEMA = build_schema(
    file_id=LongType(), file_name=StringType(), file_bytes=BinaryType()
)
PRICE_REQUESTS_SCHEMA = build_schema(
    request_id=LongType(),
    beds=IntegerType(),
    rating=DoubleType(),
    property_type=StringType(),
    is_desert=BooleanType(),
    is_luxe=BooleanType(),
)


def require_columns(df: DataFrame, column_names: Iterable[str], label: str) -> None:
    """Raise if `df` is missing any required column. `label` identifies `df` in the error message."""
    missing_columns = [name for name in column_names if name not in df.columns]
    if missing_columns:
        raise SchemaMismatchError(f"{label}: missing columns {missing_columns}")


def require_schema(
    df: DataFrame, schema: StructType, label: str, exact: bool = False
) -> None:
    """Raise if a column of `schema` is missing or has the wrong type. `exact` also rejects extra columns.

    Spark would otherwise fill missing columns with nulls, masking a malformed delivery.
    """
    require_columns(df, schema.names, label)
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaMismatchError(f"{label}: {'; '.join(type_mismatches)}")
    extra_columns = [name for name in actual_types if name not in schema.names]
    if exact and extra_columns:
        raise SchemaMismatchError(f"{label}: unexpected columns {extra_columns}")
