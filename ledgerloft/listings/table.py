"""The listings table, which loads CSV records in a single write and evolves its schema for new headers."""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloft.functions.names import fingerprint, sql_string_literal
from ledgerloft.sources.folders import Folder
from ledgerloft.sources.schemas import require_schema
from ledgerloft.sources.tables import BatchId, Table, WriteResult

OTHER_FIELDS = "other_fields"
QUARANTINE_COLUMNS = ("file_id", "file_name", "record_no", "reason", "record_text")


class ListingTable(Table):
    """A table that stores unknown headers in the `other_fields` map and reads them as trailing string columns.

    Loads do not need to know the headers before writing, and sparse columns add no cost to other rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, id_column="listing_id")

    def load_records(
        self,
        records: DataFrame,
        write_quarantine: Callable[[DataFrame], WriteResult],
        batch_ids: Sequence[BatchId],
        replace: bool,
    ) -> tuple[WriteResult, WriteResult]:
        """Write cleaned records in one job, routing those with a rejection `reason` to `write_quarantine`.

        The listings are committed last, so a committed version implies the whole load completed.
        """
        if not replace:
            self._merge_small_folders()
        state = self._state_or_empty()
        df = self._with_generated(records, state)
        part = self.versions.new_part()
        observation = Observation()
        is_accepted = F.col("reason").isNull()
        folder = Folder(self.spark, f"{self.location}/{part}")
        metrics = [
            F.count_if(is_accepted).alias("sent"),
            F.max(self.id_column).alias("highest_id"),
        ]
        flagged_df = df.observe(observation, *metrics).withColumn(
            "accepted", is_accepted
        )
        flagged_df.write.partitionBy("accepted").parquet(folder.location)
        accepted_parts, rejected_parts = (
            [f"{part}/{name}"] * folder.has(name)
            for name in ("accepted=true", "accepted=false")
        )

        schema = df.drop("file_name", "reason", "record_text", OTHER_FIELDS).schema
        schema = StructType([*schema, df.schema[OTHER_FIELDS]])
        is_append = state.version and not replace
        existing_extra_cols = _extra_columns(state.schema) if is_append else []
        schema = _with_extra_columns(
            self._scan(schema, accepted_parts), existing_extra_cols
        )
        if is_append:
            require_schema(
                self._scan(schema, []), state.schema, f"records for {self.location}"
            )
        else:
            state = dataclasses.replace(state, parts=())
        quarantined = write_quarantine(
            self._scan(df.select(*QUARANTINE_COLUMNS).schema, rejected_parts)
        )
        return (
            self._commit(state, schema, accepted_parts, batch_ids, **observation.get),
            quarantined,
        )

    def _derived(self, schema: StructType) -> dict[str, str]:
        return {
            name: f"{OTHER_FIELDS}[{sql_string_literal(_column_to_header(name))}]"
            for name in _extra_columns(schema)
        }

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        derived_exprs = self._derived(schema)
        stored_df = super()._scan(schema[: len(schema) - len(derived_exprs)], parts)
        return stored_df.select(
            "*", *[F.expr(sql).alias(name) for name, sql in derived_exprs.items()]
        )


def _extra_columns(schema: StructType) -> list[str]:
    return (
        schema.names[schema.names.index(OTHER_FIELDS) + 1 :]
        if OTHER_FIELDS in schema.names
        else []
    )


def _with_extra_columns(
    listings: DataFrame, existing_extra_cols: Sequence[str]
) -> StructType:
    """Return the listings schema extended with the existing extra columns and one per new header."""
    header_to_col = {_column_to_header(name): name for name in existing_extra_cols}
    used_names = {name.lower() for name in (*listings.columns, *existing_extra_cols)}
    for (header,) in sorted(
        listings.select(F.explode(F.map_keys(OTHER_FIELDS))).distinct().collect()
    ):
        if header not in header_to_col:
            # Use the header as the column name unless it is empty or could collide with another column.
            is_available = (
                header
                and header.lower() not in used_names
                and _column_to_header(header) == header
            )
            header_to_col[header] = (
                header if is_available else f"{header}__{fingerprint(header)}"
            )
            used_names.add(header_to_col[header].lower())
    return StructType(
        [
            *listings.schema,
            *[StructField(name, StringType()) for name in header_to_col.values()],
        ]
    )


def _column_to_header(column_name: str) -> str:
    header, _, suffix = column_name.rpartition("__")
    return header if suffix == fingerprint(header) else column_name
