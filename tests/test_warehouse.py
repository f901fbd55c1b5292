"""Tests that warehouse writes are atomic and never modify existing data files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt import Warehouse
from forecourt.errors import ConcurrentWriteError, ConstraintError, MissingTableError
from forecourt.jobs.steps import run_concurrently
from forecourt.sources import warehouse as warehouse_module
from forecourt.sources.scratch import (
    get_application_folder,
    create_small_dataframe,
    materialize,
    temporary_scratch,
)
from forecourt.sources.warehouse import shallow_clone
from tests.support import to_multiset


def make_part_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "part string, value int")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError, match="sales_raw"):
        warehouse.read("sales_raw")


def test_replace_can_read_from_target_table(spark, tmp_path):
    root = str(tmp_path / "odd [name] *")
    warehouse = Warehouse(spark, root)
    warehouse.replace("t", make_part_value_df(spark, ("a", 1)))
    original_df = warehouse.read("t")
    warehouse.replace("t", original_df.withColumn("value", F.col("value") + 1))
    assert to_multiset(Warehouse(spark, root).read("t")) == to_multiset([("a", 2)])
    assert to_multiset(original_df) == to_multiset([("a", 1)])


@pytest.mark.parametrize("publish", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, publish):
    warehouse.replace("t", spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 90).isNull()
    )
    with pytest.raises(PySparkException):
        publish(warehouse, "t", failing_df)
    assert to_multiset(warehouse.read("t")) == to_multiset([(0,), (1,)])


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("t", make_part_value_df(spark, ("a", 1)))
    with pytest.raises(ConstraintError):
        warehouse.append("t", spark.range(1))


def test_write_fails_when_concurrent_writer_commits_first(
    spark, warehouse, monkeypatch
):
    concurrent_writer = Warehouse(spark, warehouse.root)

    def write_after_concurrent_commit(name, df):
        concurrent_writer.append(name, make_part_value_df(spark, ("rival", 1)))
        return concurrent_writer.write(name, df)

    monkeypatch.setattr(warehouse, "write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        warehouse.append("t", make_part_value_df(spark, ("slow", 1)))
    assert to_multiset(concurrent_writer.read("t")) == to_multiset([("rival", 1)])


def test_replace_where_preserves_unmatched_rows_without_rewriting_files(
    spark, warehouse
):
    warehouse.replace(
        "t", make_part_value_df(spark, ("a", 1), ("b", 2), ("c", 3), (None, 4))
    )
    original_files = set(warehouse.read("t").inputFiles())
    warehouse.replace_where(
        "t", make_part_value_df(spark, ("a", 10)), "part", ["a", "b"]
    )
    assert to_multiset(warehouse.read("t")) == to_multiset(
        [("a", 10), ("c", 3), (None, 4)]
    )
    warehouse.replace_where(
        "t", make_part_value_df(spark, ("b", 20), (None, 40)), "part", ["b", None]
    )
    assert to_multiset(warehouse.read("t")) == to_multiset(
        [("a", 10), ("b", 20), ("c", 3), (None, 40)]
    )
    assert original_files < set(warehouse.read("t").inputFiles())


def test_repeated_replacements_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_REPLACEMENTS", 2)
    warehouse.replace("t", make_part_value_df(spark, ("kept", 0)))
    for value in range(6):
        warehouse.replace_where(
            "t", make_part_value_df(spark, ("a", value)), "part", ["a"]
        )
        assert len(warehouse.version("t").content.parts) <= 3
    assert to_multiset(warehouse.read("t")) == to_multiset([("kept", 0), ("a", 5)])


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id in (0, 1, 1, 0):
        warehouse.append("t", make_part_value_df(spark, ("a", batch_id)), batch_id)
    assert to_multiset(warehouse.read("t")) == to_multiset([("a", 0), ("a", 1)])


def test_writing_to_shallow_clone_leaves_source_unchanged(spark, awkward_dir):
    original_files = set(Path(awkward_dir).rglob("*"))
    clone = shallow_clone(spark, awkward_dir)
    places_df = clone.read("place_names")
    clone.append("place_names", places_df)
    assert to_multiset(clone.read("place_names")) == to_multiset(
        places_df
    ) + to_multiset(places_df)
    assert set(Path(awkward_dir).rglob("*")) == original_files


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_removes_only_files_written_in_its_scope(spark):
    def write_scratch_file():
        return Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with temporary_scratch(spark):
        temp_file = run_concurrently(spark, {"step": write_scratch_file})["step"]
        assert temp_file.exists()
    assert [
        path.exists() for path in (existing_file, temp_file, write_scratch_file())
    ] == [True, False, True]


def test_scratch_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(applicationId="app", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///tables/"}, sparkContext=context
    )
    assert (
        get_application_folder(session)
        == "hdfs:///tables/forecourt-scratch/forecourt-app"
    )


def test_discard_superseded_removes_only_directories_from_current_run(spark, warehouse):
    def publish(writer, value):
        writer.replace(
            "t",
            writer.write_partitioned(
                "t", make_part_value_df(spark, ("a", value)), "part"
            ),
        )
        return writer.content("t").parts[0].path.rpartition("/")[0]

    paths = [
        publish(Warehouse(spark, warehouse.root), 1),
        publish(warehouse, 2),
        publish(warehouse, 3),
    ]
    assert warehouse.discard_superseded("t") == paths[:1]
    assert [Path(path.removeprefix("file:")).exists() for path in paths] == [
        True,
        False,
        True,
    ]
    assert to_multiset(warehouse.read("t")) == to_multiset([("a", 3)])
