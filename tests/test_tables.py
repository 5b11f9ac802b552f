"""Tests for versioned tables, sorted exports and the shared working directory."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloft.errors import (
    LedgerloftError,
    NothingSavedError,
    RowCountError,
    SchemaMismatchError,
    WriteConflictError,
)
from ledgerloft.sources.folders import materialize, get_shared_folder, short_lived_steps
from ledgerloft.sources.sorted_files import read_with_row_numbers, write_sorted
from ledgerloft.sources.tables import BatchId, KeyedTable, SnapshotTable, Table
from tests.compare import assert_same_rows
from tests.support import create_df, stopped_before, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), id_column="row_id")


def test_missing_table_raises_and_new_table_is_empty(table):
    with pytest.raises(NothingSavedError, match="no table is saved"):
        table.read()
    table.create_if_missing(StructType.fromDDL("row_id long, id long"))
    assert table.read().columns == ["row_id", "id"]
    assert table.read().count() == 0


def test_ids_are_not_reused_after_overwrite(spark, table):
    table.replace(create_df(spark, "row_id long, id long", [(2, 0), (70, 0)]))
    assigned_ids = [2, 70]
    for write in (table.append, table.append, table.replace):
        assigned_ids += values(write(spark.range(0, 20, 1, 3)).rows, "row_id")
    assert len(set(assigned_ids)) == 62
    assert table.read().count() == 20


@pytest.mark.parametrize(
    "columns", ["other long", "id string", "id long, more int", "row_id long, id long"]
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    table.append(spark.range(2))
    with pytest.raises(SchemaMismatchError):
        table.append(create_df(spark, columns, []))
    assert table.versions.current() == 1


def test_batch_append_is_idempotent_across_compaction(spark, table):
    counts = [
        table.append(spark.range(3), BatchId("feed", batch_id)).count
        for batch_id in (0, 1, 1, 0, 2)
    ]
    expected_rows = table.read().collect()
    table.consolidate(keep=1)
    counts.append(table.append(spark.range(3), BatchId("feed", 2)).count)
    assert counts == [3, 3, 0, 0, 3, 0]
    assert (len(table.folders()), len(table.unused_folders())) == (2, 2)
    assert_same_rows(table.read(), expected_rows)


def test_failed_or_interrupted_overwrite_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("task lost")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="task lost"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    with stopped_before(table.versions, "publish"):
        table.replace(spark.range(100))
    assert sorted(values(table.read(), "id")) == [0, 1, 2]


def test_reads_have_snapshot_isolation_during_overwrite(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (
        snapshot_df.count(),
        table.read(version=1).count(),
        table.read().count(),
    ) == (3, 3, 5)


def test_row_count_mismatch_prevents_commit(spark, table):
    original_scan = table._scan
    with mock.patch.object(
        table,
        "_scan",
        lambda schema, parts: original_scan(schema, parts).filter("id > 0"),
    ):
        with pytest.raises(RowCountError):
            table.replace(spark.range(3))
    assert not table.exists()


def test_commit_from_stale_version_raises_write_conflict(spark, table):
    table.append(spark.range(1))
    with pytest.raises(WriteConflictError):
        table.versions.publish({}, after=0)


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.MAX_PARTS = 3
    batches = [
        [("a", 1), ("b", 1), ("b", 2)],
        [("b", 3), ("c", 3)],
        [("c", 4), ("c", 5)],
        [("d", 6)],
    ]
    for rows in batches:
        assert table.upsert(
            create_df(spark, "key string, value int", rows)
        ).count == len(rows)
    assert len(table.folders()) == 2
    assert_same_rows(
        table.outcomes_since(1),
        [
            ("a", 1, "kept"),
            ("b", 3, "updated"),
            ("c", 4, "inserted"),
            ("c", 5, "inserted"),
            ("d", 6, "inserted"),
        ],
    )
    with pytest.raises(NothingSavedError, match="holds a keyed table"):
        Table(spark, str(tmp_path)).read()


def test_auto_compaction_limits_folder_count_without_rewriting_large_folder(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(300_000).withColumn("batch", F.lit(-1)))
    (large_folder,) = table.folders()
    for batch_id in range(100):
        table.upsert(
            create_df(spark, "id long, batch int", [(batch_id % 7, batch_id)]),
            BatchId("feed", batch_id),
        )
        assert len(table.folders()) <= table.MAX_PARTS
    assert table.folders()[0] == large_folder and table.read().count() == 300_000
    assert_same_rows(
        table.lookup(create_df(spark, "id long", [(1,), (7,), (-1,), (None,)])),
        [(1, 99), (7, -1)],
    )


def test_rejects_name_of_unrelated_catalog_table(spark):
    spark.sql("CREATE VIEW default.not_ours AS SELECT 1 AS id")
    with pytest.raises(LedgerloftError, match="exists, but"):
        Table(spark, "default.not_ours")


def test_replace_snapshots_preserves_other_snapshots(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "day")
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    table.replace_snapshots(
        create_df(spark, "day date, value int", [(day, 1) for day in days]), days
    )
    table.replace_snapshots(
        create_df(spark, "day date, value int", [(days[1], 2)]), days[1:]
    )
    assert_same_rows(table.read(), [(days[0], 1), (days[1], 2)])


@pytest.mark.parametrize("size", [0, 500])
def test_exported_rows_are_sorted_in_filename_order(spark, tmp_path, size):
    export_dir = tmp_path / "export"
    write_sorted(spark.range(size).repartition(3), [F.desc("id")], str(export_dir))
    files = sorted(export_dir.glob("*.parquet"))
    exported_ids = [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ]
    assert exported_ids == list(reversed(range(size)))
    assert_same_rows(
        read_with_row_numbers(spark, str(export_dir), "position"),
        [(size - n, n) for n in range(size)],
    )


def test_materialize_uses_shared_folder_and_supports_scoped_cleanup(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(materialize(spark.range(3)))
    with short_lived_steps():
        temp_file = get_first_input_file(materialize(spark.range(3)))
        assert temp_file.exists()
    assert retained_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert retained_file.exists()
    assert not temp_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(LedgerloftError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
