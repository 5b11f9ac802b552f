"""Helpers for registering tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerloft.functions.names import quoted, sql_string_literal


def is_table_name(location: str) -> bool:
    """Return whether `location` is a catalog table name. Anything containing a slash is a path."""
    return "/" not in location


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, at `location` or by default in the session's warehouse."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(namespace)}{location_clause}"
    )


def get_namespace(spark: SparkSession, name: str) -> str:
    """Return the namespace of `namespace.table`, or the current namespace if `name` is unqualified."""
    return name.rpartition(".")[0] or spark.catalog.currentDatabase()


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table or view exists in the catalog."""
    return spark.catalog.tableExists(_quote_qualified_name(name))


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's directory under its namespace, using the warehouse default for a new namespace."""
    namespace = get_namespace(spark, name)
    if spark.catalog.databaseExists(_quote_qualified_name(namespace)):
        parent = dict(
            spark.sql(
                f"DESCRIBE NAMESPACE {_quote_qualified_name(namespace)}"
            ).collect()
        )["Location"]
    else:
        parent = f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace.rpartition('.')[2].lower()}.db"
    return f"{parent}/{name.rpartition('.')[2].lower()}"


def register(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    parts: Sequence[str],
    derived: Mapping[str, str],
) -> None:
    """Register `name` as a view over the Parquet directories `parts` under `location`.

    `derived` maps derived columns to their SQL expressions. A view is used because redefining it
    swaps the files and schema atomically. Directories written before a column was added return
    null for that column.
    """

    def build_select_list(stored_cols: Sequence[str]) -> str:
        nulls = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in schema
        }
        exprs = {column: quoted(column) for column in stored_cols} | dict(
            derived if stored_cols else {}
        )
        return ", ".join(
            f"{exprs.get(column, null)} AS {quoted(column)}"
            for column, null in nulls.items()
        )

    queries = []
    for stored_cols, group in groupby(
        parts, lambda part: spark.read.parquet(f"{location}/{part}").columns
    ):
        path_glob = location + "/{" + ",".join(group) + "}"
        queries.append(
            f"SELECT {build_select_list(stored_cols)} FROM parquet.{quoted(path_glob)}"
        )
    query = " UNION ALL ".join(queries) or f"SELECT {build_select_list([])} WHERE false"
    create_namespace(spark, get_namespace(spark, name))
    spark.sql(
        f"{'ALTER' if table_exists(spark, name) else 'CREATE'} VIEW {_quote_qualified_name(name)} AS {query}"
    )


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))
