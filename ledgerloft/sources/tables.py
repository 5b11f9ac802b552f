"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Spark handles all data I/O. A table only tracks metadata in its version log: its committed Parquet
folders, its schema, its highest ID, and the batches already written.
"""

import dataclasses
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloft.errors import LedgerloftError, RowCountError, SchemaMismatchError
from ledgerloft.functions.names import quoted
from ledgerloft.operators.matching import filter_by_keys
from ledgerloft.reporting import log_list
from ledgerloft.session import estimate_size_bytes
from ledgerloft.sources import catalog
from ledgerloft.sources.folders import Folder
from ledgerloft.sources.schemas import require_schema
from ledgerloft.sources.versions import VersionLog


@dataclass(frozen=True)
class BatchId:
    """Idempotency key for a write. Streams use increasing batch numbers."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class WriteResult:
    """The rows of a single write, read back from storage, and their verified count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class _TableState:
    version: int = 0
    columns: dict | None = None
    parts: Sequence[str] = ()
    highest_id: int = 0
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def holds(self, batch: BatchId) -> bool:
        return self.batches.get(batch.name, -1) >= batch.number


class Table:
    """A versioned table, identified by path or, if `location` has no slash, by catalog name.

    Catalog tables expose every committed write to SQL. Rows written without `id_column` get
    generated IDs that are never reused. `sorted_by` sorts each file so lookups can skip most pages.
    """

    KIND = "table"
    MAX_PARTS = 16
    # Compacting a folder of this size costs more than it would ever save in file listing.
    SETTLED_BYTES: float = 16 << 30

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        id_column: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.id_column = id_column
        self.sorted_by = list(sorted_by)
        self.name = location if catalog.is_table_name(location) else None
        table_path = (
            catalog.get_table_location(spark, location) if self.name else location
        )
        self.versions = VersionLog(spark, table_path, self.KIND)
        self.location = self.versions.location
        if self.name and self.exists():
            # A previous run may have failed before registering, or the catalog may be session-scoped.
            self._register(self._state())
        elif self.name and catalog.table_exists(spark, self.name):
            raise LedgerloftError(
                f"{self.name} exists, but is not kept in {self.location}"
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.versions.current() > 0

    def schema(self) -> StructType:
        """Return the current table schema."""
        return self._state().schema

    def folders(self) -> list[str]:
        """Return the Parquet folders that make up the current version."""
        return self._locate(self._state().parts)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted writes, for a retention job to expire."""
        active_names = {part.split("/")[1] for part in self._state().parts}
        data_dir = Folder(self.spark, f"{self.location}/data")
        return [
            f"{data_dir.location}/{name}"
            for name in data_dir.names()
            if name not in active_names
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the current one. The result is isolated from later writes."""
        state = self._state(version)
        return self._scan(state.schema, state.parts)

    def last_batch(self, name: str) -> int:
        """Return the last batch number committed under `name`, or -1 if there is none."""
        return self._state_or_empty().batches.get(name, -1)

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._state_or_empty().holds(batch)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_TableState(columns=schema.jsonValue()))

    def widen(self, schema: StructType) -> None:
        """Evolve the schema by adding columns without rewriting files. They are null for existing rows."""
        state = self._state()
        require_schema(
            self._scan(schema, []), state.schema, f"new schema of {self.location}"
        )
        if schema.names != state.schema.names:
            self._publish(dataclasses.replace(state, columns=schema.jsonValue()))

    def append(self, rows: DataFrame, *batches: BatchId) -> WriteResult:
        """Append rows matching the table schema exactly, unless the batches are already committed."""
        if self.id_column in rows.columns:
            raise SchemaMismatchError(
                f"{self.id_column} is generated and cannot be appended"
            )
        self._merge_small_folders()
        state = self._state_or_empty()
        rows = self._with_generated(rows, state)
        if state.version:
            rows = self._conform(rows, state)
        return self._write(rows, state, batches)

    def replace(self, rows: DataFrame, *batches: BatchId) -> WriteResult:
        """Overwrite the data and schema with `rows`. Readers see the old version until the commit."""
        state = dataclasses.replace(self._state_or_empty(), parts=())
        return self._write(self._with_generated(rows, state), state, batches)

    def consolidate(self, keep: int = 0) -> None:
        """Compact all but the first `keep` folders into one."""
        state = self._state()
        rows = self._scan(state.schema, state.parts[keep:])
        if self.sorted_by:
            rows = rows.repartitionByRange(*self.sorted_by)
        self._write(rows, dataclasses.replace(state, parts=state.parts[:keep]), [])

    def _merge_small_folders(self) -> None:
        """Run compaction when the latest `MAX_PARTS` folders are all smaller than `SETTLED_BYTES`.

        A folder is compacted only with newer folders that total at least its size. This keeps
        write amplification logarithmic, however long a stream runs.
        """
        state = self._state_or_empty()
        if len(state.parts) < self.MAX_PARTS:
            return
        sizes = [
            estimate_size_bytes(self._scan(state.schema, [part]))
            for part in state.parts[-self.MAX_PARTS :]
        ]
        if max(sizes) < self.SETTLED_BYTES:
            while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
                sizes.pop(0)
            self.consolidate(keep=len(state.parts) - len(sizes))

    def _write(
        self, rows: DataFrame, state: _TableState, batches: Sequence[BatchId]
    ) -> WriteResult:
        if batches and all(map(state.holds, batches)):
            return WriteResult(self._scan(rows.schema, []), 0)
        if self.sorted_by:
            rows = rows.sortWithinPartitions(*self.sorted_by)
        observation = Observation()
        highest_id = F.max(self.id_column or F.lit(0)).alias("highest_id")
        parts = self._write_files(
            rows.observe(observation, F.count("*").alias("sent"), highest_id)
        )
        return self._commit(state, rows.schema, parts, batches, **observation.get)

    def _commit(
        self,
        state: _TableState,
        schema: StructType,
        parts: Sequence[str],
        batches: Sequence[BatchId],
        sent: int,
        highest_id: int | None,
    ) -> WriteResult:
        written_df = self._scan(schema, parts)
        row_count = written_df.count()
        if row_count != sent:
            raise RowCountError(
                f"sent {sent} rows to {self.location}, found {row_count}"
            )
        self._publish(
            dataclasses.replace(
                state,
                columns=written_df.schema.jsonValue(),
                parts=[*state.parts, *parts],
                highest_id=max(state.highest_id, highest_id or 0),
                batches=state.batches | {batch.name: batch.number for batch in batches},
            )
        )
        if (
            state.version
            and not state.parts
            and (unused_paths := self.unused_folders())
        ):
            log_list(f"folders that {self.location} no longer uses", unused_paths)
        return WriteResult(written_df, row_count)

    def _write_files(self, rows: DataFrame) -> list[str]:
        part = self.versions.new_part()
        rows.write.parquet(f"{self.location}/{part}")
        return [part]

    def _with_generated(self, rows: DataFrame, state: _TableState) -> DataFrame:
        if self.id_column is None or self.id_column in rows.columns:
            return rows
        new_id = F.monotonically_increasing_id() + (state.highest_id + 1)
        return rows.select(new_id.alias(self.id_column), "*")

    def _conform(self, rows: DataFrame, state: _TableState) -> DataFrame:
        require_schema(rows, state.schema, f"rows for {self.location}", exact=True)
        return rows.select(*map(quoted, state.schema.names))

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._locate(parts))

    def _locate(self, parts: Sequence[str]) -> list[str]:
        return [f"{self.location}/{part}" for part in parts]

    def _state(self, version: int | None = None) -> _TableState:
        return _TableState(**self.versions.read(version))

    def _state_or_empty(self) -> _TableState:
        version = self.versions.current()
        return self._state(version) if version else _TableState()

    def _publish(self, state: _TableState) -> None:
        record = dataclasses.asdict(state) | {"version": state.version + 1}
        self.versions.publish(record, after=state.version)
        if self.name:
            self._register(state)

    def _register(self, state: _TableState) -> None:
        derived_columns = self._derived(state.schema)
        catalog.register(
            self.spark,
            self.name,
            state.schema,
            self.location,
            state.parts,
            derived_columns,
        )

    def _derived(self, schema: StructType) -> dict[str, str]:
        """Map each derived column (computed rather than read from files) to its SQL expression."""
        return {}


class KeyedTable(Table):
    """A path-based table that supports upserts by key. Keys must not be null.

    Uses merge-on-read: upserts write only the changed rows, and reads filter out superseded rows.
    """

    KIND = "keyed table"
    # No size limit on compaction, since it is what removes superseded rows.
    SETTLED_BYTES = math.inf
    _WRITTEN_IN = "_written_in"

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        super().__init__(spark, Folder(spark, location).location, sorted_by=keys)
        self.keys = list(keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest rows for each key."""
        return super().read(version).drop(self._WRITTEN_IN)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in `keys_df`. Only matches are shuffled; see `filter_by_keys`."""
        state = self._state()
        matched_df = filter_by_keys(
            super()._scan(state.schema, state.parts), keys_df, self.keys
        )
        return self._newest(matched_df).drop(self._WRITTEN_IN)

    def upsert(self, rows: DataFrame, *batches: BatchId) -> WriteResult:
        """Insert `rows`, replacing all existing rows with the same keys."""
        result = self.append(rows, *batches)
        return WriteResult(result.rows.drop(self._WRITTEN_IN), result.count)

    def outcomes_since(self, version: int) -> DataFrame:
        """Return current rows with an `outcome` of 'kept', 'updated' or 'inserted' relative to `version`."""
        previous_keys_df = (
            self.read(version)
            .select(*self.keys, F.lit(True).alias("_known"))
            .distinct()
        )
        outcome = (
            F.when(F.col(self._WRITTEN_IN) <= version, "kept")
            .when(F.col("_known"), "updated")
            .otherwise("inserted")
        )
        current_df = super().read()
        columns = current_df.drop(self._WRITTEN_IN).columns
        return current_df.join(previous_keys_df, self.keys, "left").select(
            *columns, outcome.alias("outcome")
        )

    def _with_generated(self, rows: DataFrame, state: _TableState) -> DataFrame:
        return rows.withColumn(self._WRITTEN_IN, F.lit(state.version + 1))

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        base_df = super()._scan(schema, parts[:1])
        if len(parts) < 2:
            return base_df
        changes_df = super()._scan(schema, parts[1:])
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return (self._newest(changes_df) if len(parts) > 2 else changes_df).unionByName(
            unchanged_df
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(self._WRITTEN_IN))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


class SnapshotTable(Table):
    """A table partitioned by snapshot date, where each partition can be overwritten independently."""

    KIND = "snapshot table"
    _FOLDER_COLUMN = "snapshot"

    def __init__(self, spark: SparkSession, location: str, date_column: str):
        super().__init__(spark, location)
        self.date_column = date_column

    def replace_snapshots(self, rows: DataFrame, dates: Iterable) -> WriteResult:
        """Overwrite the partitions for `dates` with `rows`, which must not contain any other dates."""
        state = self._state_or_empty()
        if state.version:
            rows = self._conform(rows, state)
        replaced_suffixes = tuple(f"/{self._FOLDER_COLUMN}={day}" for day in dates)
        retained_parts = [
            part for part in state.parts if not part.endswith(replaced_suffixes)
        ]
        return self._write(rows, dataclasses.replace(state, parts=retained_parts), [])

    def _write_files(self, rows: DataFrame) -> list[str]:
        part = self.versions.new_part()
        folder = Folder(self.spark, f"{self.location}/{part}")
        rows = rows.withColumn(self._FOLDER_COLUMN, F.col(self.date_column))
        rows.write.partitionBy(self._FOLDER_COLUMN).parquet(folder.location)
        return [
            f"{part}/{name}"
            for name in folder.names()
            if name.startswith(self._FOLDER_COLUMN)
        ]
