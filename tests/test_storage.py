"""Tests for published tables, saved models and upserts, including recovery from interrupted runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error

from cohortkit.operators import joins
from cohortkit.operators.profile import compute_fingerprint
from cohortkit.plans import ingest
from cohortkit.runtime import ScratchTables, local_table, materialize, new_shared_folder
from cohortkit.sources.workspace import KeyedTable, VersionedFolder, Workspace
from tests.support import LINES_SCHEMA, make_line_rows, rows, read_arrow_table


@pytest.fixture
def workspace(spark, output_dir):
    return Workspace.open(spark, output_dir)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_tables_are_deleted_on_release_or_exit_unless_kept(spark):
    with ScratchTables() as scratch:
        tables = [scratch.store(spark.range(3)) for _ in range(3)]
        files = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
        scratch.release(tables[0])
        retained_df = scratch.keep(tables[1])
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [
        False,
        True,
        False,
    ] and retained_df.count() == 3


def test_new_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(cluster_session, "scratch")


def test_failed_write_leaves_previous_version_readable(spark, workspace):
    workspace.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        workspace.publish(
            "numbers", spark.range(1).select(coalesce(raise_error("stopped"), "id"))
        )
    assert rows(workspace.table("numbers")) == [(0,), (1,)]
    workspace.publish("numbers", spark.range(1))
    assert rows(workspace.table("numbers")) == [(0,)]


def test_loads_latest_model_and_does_not_refit_frozen_model(workspace):
    assert workspace.load_model("model") is None
    assert workspace.frozen_model("model", lambda: {"value": 0.1}) == {"value": 0.1}
    assert workspace.frozen_model("model", lambda: {"value": 0.2}) == {"value": 0.1}
    workspace.save_model("model", {"value": None})
    assert workspace.load_model("model") == {"value": None}


def test_upserts_are_idempotent_and_compacted_into_snapshots(
    spark, workspace, monkeypatch
):
    table = KeyedTable(
        workspace.folder,
        "id",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_pending=2,
    )
    for version in (0, 1, 1, 2, 0, 3):
        table.upsert(spark.range(version + 1).withColumn("n", lit(1)), version)
    assert rows(table.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    version_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert sorted(version_dir.parent.name for version_dir in version_dirs) == [
        "changes",
        "snapshots",
    ]

    table.upsert(spark.range(1).withColumn("n", lit(5)), 4)
    table.upsert(spark.range(3, 5).withColumn("n", lit(5)), 5)
    assert rows(table.read()) == [(0, 9), (1, 3), (2, 2), (3, 6), (4, 5)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert rows(table.read()) == [(0, 9), (1, 3), (2, 2), (3, 6), (4, 5)]


def test_fingerprint_depends_on_content_not_row_order(spark):
    def fingerprint_rows(*records):
        return compute_fingerprint(local_table(spark, records, "a int, b int"))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows((1, None)),
                fingerprint_rows((None, 1)),
                fingerprint_rows((1, None), (1, None)),
            }
        )
        == 4
    )


def test_faculty_upsert_is_atomic_and_idempotent(
    spark, awkward_dir, workspace, monkeypatch
):
    original_write = VersionedFolder.write

    def fail_before_commit(self, df, number):
        result = original_write(self, df, number)
        if number == 1:
            Path(self.latest().path, "_SUCCESS").unlink()
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "write", fail_before_commit)
        ingest.upsert_faculty_delivery(spark, awkward_dir, workspace.folder.path)
    faculty_directory = ingest.get_faculty_directory(workspace)
    assert rows(faculty_directory.read().select("last_merge").distinct()) == [(0,)]

    expected_rows = rows(ingest.upsert_faculty_delivery(spark, awkward_dir))
    assert (
        rows(ingest.upsert_faculty_delivery(spark, awkward_dir, workspace.folder.path))
        == expected_rows
    )
    profiles = rows(faculty_directory.read())
    assert (
        rows(ingest.upsert_faculty_delivery(spark, awkward_dir, workspace.folder.path))
        == expected_rows
    )
    assert rows(faculty_directory.read()) == profiles
    assert (
        workspace.table("rows_without_id").count()
        == read_arrow_table(awkward_dir, "faculty")["faculty_id"].null_count
    )
    assert "bad_id" in {
        row.reason for row in workspace.table("rejected_lines").collect()
    }


def test_new_delivery_is_upserted_into_existing_table(
    spark, empty_dir, data, output_dir
):
    def run_upsert():
        result_df = ingest.upsert_faculty_delivery(spark, data.path, output_dir)
        return rows(result_df.select("faculty_id", "outcome", "full_name"))

    lines = make_line_rows(
        {
            "faculty/a.csv": [
                "header",
                *(prefix + "," * 11 for prefix in ("1,Ann", "1,", "2,Bo")),
            ]
        }
    )
    data.add("faculty", read_arrow_table(empty_dir, "faculty"))
    data.add_rows("csv_lines", LINES_SCHEMA, lines[:2])
    assert run_upsert() == [(1, "inserted", "Ann")]
    data.add_rows("csv_lines", LINES_SCHEMA, lines[2:])
    assert run_upsert() == [(1, "updated", None), (2, "inserted", "Bo")]
