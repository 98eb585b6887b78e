"""Tests for scratch folders and the versioned append and upsert tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from lotwise.storage.scratch import create_scratch_folder, get_shared_folder
from lotwise.storage.tables import AppendTable, UpsertTable
from tests.support.comparison import assert_same_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def input_folder_names(df, parent_level=0):
    return {
        Path(file).parents[parent_level].name
        for file in df.inputFiles()
        if "/schema/" not in file
    }


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(get_shared_folder(spark) + "/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_deletes_and_compaction(spark, out):
    table = UpsertTable(spark, out, ["key"])
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_key_value_df(spark, (None, 2), ("c", 2)))
    table.upsert(
        make_key_value_df(spark, ("a", -1), ("c", None)), delete_when=col("value") < 0
    )
    assert_same_rows(table.read(), [("b", 1), (None, 2), ("c", None)])

    table.upsert(make_key_value_df(spark, ("a", 4)), version=7)
    assert input_folder_names(table.read()) == {"0000000007-snapshot"}
    assert_same_rows(table.read(), [("a", 4), ("b", 1), (None, 2), ("c", None)])
    lookup_keys = make_key_value_df(spark, ("a", 0), (None, 0)).select("key")
    assert_same_rows(table.read(up_to=1, matching=lookup_keys), [("a", 1), (None, 2)])

    table.upsert(
        make_key_value_df(spark, ("b", -1), ("c", 5)), delete_when=col("value") < 0
    )
    table.upsert(make_key_value_df(spark, ("c", 6)), version=15)
    assert input_folder_names(table.read()) == {
        "0000000007-snapshot",
        "0000000015-folded",
    }
    assert_same_rows(table.read(), [("a", 4), (None, 2), ("c", 6)])


def test_append_table_compacts_commits_and_prunes_partitions(spark, out):
    table = AppendTable(spark, out, partition=col("id") % 2)
    versions = [0, 3, 7, 8, 15, 16]
    for version in [*versions, 15]:
        table.append(spark.range(version, version + 1), version)
    table.append(spark.range(0), 17)
    assert_same_rows(table.read(), zip(versions))
    assert input_folder_names(table.read(), 1) == {
        "0000000007-snapshot",
        "0000000015-folded",
        "0000000016-changes",
    }
    assert_same_rows(table.read(up_to=8, partitions=[1]), [(3,), (7,)])
    assert input_folder_names(table.read(partitions=[1])) == {"_partition=1"}
    assert table.added(17).isEmpty() and table.read(partitions=[]).columns == ["id"]


def test_uncommitted_write_is_not_visible_and_append_is_idempotent(spark, out):
    table = AppendTable(spark, out)
    table.append(make_key_value_df(spark, ("a", 0)), 0)
    table.append(make_key_value_df(spark, ("lost", 1)), 1)
    Path(out, "0000000001-changes", "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 0)])

    table.append(make_key_value_df(spark, ("b", 1)), 1)
    table.append(make_key_value_df(spark, ("again", 1)), 1)
    assert_same_rows(table.read(), [("a", 0), ("b", 1)])
