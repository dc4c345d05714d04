"""Tests for stored tables, feeds and publications under failures, retries and concurrent writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cdcflow.errors import CdcFlowError, ConcurrentChangeError, TableNotFoundError
from cdcflow.schema import TRAFFIC_SCHEMA
from cdcflow.session import run_concurrently
from cdcflow.sources.catalog import CatalogTable
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.opening import open_feed, read_rows
from cdcflow.sources.publication import Publication
from cdcflow.sources.scratch import Scratch, materialize, create_temp_dir
from cdcflow.sources.tables import PartitionedTable, StoredTable
from tests.helpers import (
    to_multiset,
    commit,
    find_parquet_files,
    executed_plan,
    with_task_failure,
    make_feed_df,
    stopped_before_switch,
    create_stored_table,
    create_stored_feed,
    make_table_df,
)


def test_create_preserves_existing_table_and_drop_clears_state(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.drop()
    with pytest.raises(TableNotFoundError):
        table.read()
    assert table.create(TRAFFIC_SCHEMA)
    assert table.read().schema == TRAFFIC_SCHEMA

    table.append(make_table_df(spark, [("a", 1)]), progress=1)
    assert not table.create(TRAFFIC_SCHEMA)
    assert to_multiset(table) == to_multiset([("a", 1)])

    table.drop()
    assert table.create(TRAFFIC_SCHEMA)
    assert not to_multiset(table) and table.note("progress") is None


def test_self_overwrite_preserves_snapshot_isolation(spark, tmp_path):
    table = create_stored_table(make_table_df(spark, [("a", 1)]), tmp_path)
    original_df = table.read()
    table.overwrite(original_df.withColumn("amount", F.col("amount") + 1))
    assert (to_multiset(original_df), to_multiset(table)) == (
        to_multiset([("a", 1)]),
        to_multiset([("a", 2)]),
    )


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = create_stored_table(make_table_df(spark, [("a", 1)]), tmp_path)
    new_df = make_table_df(spark, [("b", 2)])
    with pytest.raises(PySparkException):
        table.overwrite(with_task_failure(new_df), progress=1)
    with stopped_before_switch(table):
        table.append(new_df, progress=1)
    reopened_table = StoredTable(spark, str(tmp_path))
    assert (
        to_multiset(reopened_table) == to_multiset([("a", 1)])
        and reopened_table.note("progress") is None
    )


def test_concurrent_appends_are_all_committed(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).create(TRAFFIC_SCHEMA)

    def make_append_job(amount):
        return lambda: StoredTable(spark, str(tmp_path)).append(
            make_table_df(spark, [("a", amount)])
        )

    run_concurrently(spark, *map(make_append_job, range(6)))
    assert to_multiset(StoredTable(spark, str(tmp_path))) == to_multiset(
        ("a", n) for n in range(6)
    )


def test_replace_raises_after_concurrent_overwrite(spark, tmp_path):
    table = create_stored_table(make_table_df(spark, [("a", 1)]), tmp_path)
    stale_state = table.current()
    create_stored_table(make_table_df(spark, [("a", 2)]), tmp_path)
    with pytest.raises(ConcurrentChangeError):
        table.replace(stale_state, stale_state.parts, make_table_df(spark, [("a", 3)]))
    assert to_multiset(table) == to_multiset([("a", 2)])


def test_table_is_relocatable_and_supports_special_characters_in_path(spark, tmp_path):
    create_stored_table(make_table_df(spark, [("a", 1)]), tmp_path / "odd [name] 100%")
    shutil.copytree(tmp_path / "odd [name] 100%", tmp_path / "other {place}")
    copied_table = StoredTable(spark, str(tmp_path / "other {place}"))
    assert to_multiset(copied_table) == to_multiset([("a", 1)])
    assert all("other" in path for path in copied_table.read().inputFiles())


def test_external_files_are_never_modified_or_listed_as_unused(spark, tmp_path):
    make_table_df(spark, [("a", 1)]).write.parquet(str(tmp_path / "theirs"))
    table = StoredTable(spark, str(tmp_path / "our table"))
    table.create(TRAFFIC_SCHEMA, str(tmp_path / "theirs"))
    table.append(make_table_df(spark, [("b", 2)]))
    assert (
        to_multiset(table) == to_multiset([("a", 1), ("b", 2)])
        and table.unused_files().isEmpty()
    )

    appended_files = {
        Path(path).name for path in table.read().inputFiles() if "theirs" not in path
    }
    table.overwrite(make_table_df(spark, [("c", 3)]))
    assert {
        Path(row.file_path).name for row in table.unused_files().collect()
    } == appended_files
    assert to_multiset(spark.read.parquet(str(tmp_path / "theirs"))) == to_multiset(
        [("a", 1)]
    )


def test_partition_overwrite_handles_empty_values_and_special_characters(
    spark, tmp_path
):
    origins = ["", "a/../b", "x=1 +%2F", "Ж"]
    table = PartitionedTable(spark, str(tmp_path), by=["origin"])
    table.overwrite(make_table_df(spark, [(origin, 1) for origin in origins]))
    for origin in origins:
        assert to_multiset(
            table.read_partitions(table.current(), [origin])
        ) == to_multiset([(origin, 1)])
    table.replace_partitions(
        table.current(), origins[:3], make_table_df(spark, [("", 2)])
    )
    assert to_multiset(table) == to_multiset([("", 2), ("Ж", 1)])


def test_feed_commits_are_idempotent_and_empty_commits_advance_head(spark, tmp_path):
    feed = create_stored_feed(spark, tmp_path, [])
    assert feed.head() is None
    first_row = ("a", 1, "insert", 1)
    second_row = ("b", 2, "insert", 2)
    assert commit(feed, [first_row]) and not commit(feed, [first_row])
    assert commit(feed, [first_row, second_row])
    assert not feed.commit(make_feed_df(spark, []), through=3, skip_empty=True)
    assert feed.commit(make_feed_df(spark, []), through=3)
    assert (
        to_multiset(feed) == to_multiset([first_row, second_row])
        and StoredFeed(spark, str(tmp_path)).head() == 3
    )


def test_version_range_read_prunes_out_of_range_folders(spark, tmp_path):
    rows = [("a", version, "insert", version) for version in (1, 9, 10, 25, 31)]
    feed = create_stored_feed(spark, tmp_path, rows, versions_per_folder=10)
    assert feed.head() == 31
    assert to_multiset(feed.read(10, 25)) == to_multiset(rows[2:4])
    assert len(feed.read(10, 25).inputFiles()) == 2


def test_opens_version_partitioned_parquet_as_feed(spark, tmp_path):
    rows = [("a", version, "insert", version) for version in (1, 2, 3)]
    make_feed_df(spark, rows).write.partitionBy("_commit_version").parquet(
        str(tmp_path / "feed")
    )
    feed = open_feed(spark, str(tmp_path / "feed"))
    recent_df = feed.read(2).select(
        "origin", "amount", "_change_type", "_commit_version"
    )
    assert feed.head() == 3 and to_multiset(recent_df) == to_multiset(rows[1:])
    assert dict(recent_df.dtypes)["_commit_version"] == "bigint"
    assert "PartitionFilters: [isnotnull(_commit_version" in executed_plan(recent_df)


def test_snapshot_and_feed_are_published_atomically(spark, tmp_path):
    publication = Publication(spark, str(tmp_path / "share"))
    feed = create_stored_feed(spark, tmp_path / "feed", [("a", 1, "insert", 1)])
    publication.publish(make_table_df(spark, [("a", 1)]), 1, feed)

    commit(feed, [("b", 2, "insert", 2)])
    updated_df = make_table_df(spark, [("a", 1), ("b", 2)])
    with pytest.raises(PySparkException):
        publication.publish(with_task_failure(updated_df), 2, feed)
    published = publication.open()
    assert (published.version, published.snapshot.count(), published.feed.head()) == (
        1,
        1,
        1,
    )

    for _ in range(2):
        publication.publish(updated_df, 2, feed)
    assert to_multiset(publication.open().snapshot) == to_multiset(
        updated_df
    ) and to_multiset(publication.feed()) == to_multiset(feed)

    unused_files = {
        Path(row.file_path).name for row in publication.unused_files().collect()
    }
    published_paths = [
        *publication.open().snapshot.inputFiles(),
        *publication.feed().read().inputFiles(),
    ]
    all_files = {path.name for path in (tmp_path / "share").rglob("part-*.parquet")}
    assert unused_files == all_files - {Path(path).name for path in published_paths}


def test_opening_unpublished_feed_or_withdrawn_table_raises(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    publication.publish(make_table_df(spark, [("a", 1)]), 1)
    with pytest.raises(TableNotFoundError):
        open_feed(spark, str(tmp_path))
    publication.withdraw()
    with pytest.raises(TableNotFoundError):
        read_rows(spark, str(tmp_path))


def test_catalog_table_location_holds_only_committed_rows_after_failed_write(
    spark, tmp_path
):
    table = CatalogTable(spark, "moving", str(tmp_path / "odd place's"))
    table.overwrite(make_table_df(spark, [("a", 1)]), progress=1)
    table.append(make_table_df(spark, [("b", 2)]), progress=2)
    with pytest.raises(PySparkException):
        table.overwrite(with_task_failure(table.read()), progress=3)
    (location,) = (part.path for part in table.current().parts)
    assert to_multiset(spark.read.parquet(location)) == to_multiset(
        [("a", 1), ("b", 2)]
    )
    assert (
        to_multiset(spark.sql("SELECT * FROM moving")) == to_multiset(table)
        and table.note("progress") == 2
    )


def test_sql_created_table_supports_appends_and_retains_files_on_drop(spark):
    spark.sql("CREATE TABLE theirs USING parquet AS SELECT 'a' AS origin, 1L AS amount")
    table = CatalogTable(spark, "theirs")
    original_files = spark.table("theirs").inputFiles()
    table.append(make_table_df(spark, [("b", 2)]))
    spark.sql("INSERT INTO theirs VALUES ('c', 3)")
    table.append(make_table_df(spark, [("d", 4)]))
    assert to_multiset(spark.table("theirs")) == to_multiset(
        [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    )
    table.drop()
    assert (
        not spark.catalog.tableExists("theirs")
        and spark.read.parquet(*original_files).count() == 1
    )


def test_scratch_space_deletes_intermediate_results_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = find_parquet_files(checkpoint_dir)
    with Scratch(spark, "example") as scratch:
        assert to_multiset(
            scratch.save(make_table_df(spark, [("a", 1)]))
        ) == to_multiset([("a", 1)])
        assert find_parquet_files(checkpoint_dir) > files_before
    assert find_parquet_files(checkpoint_dir) == files_before


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(make_table_df(spark, [("a", 1)]), "example").inputFiles()
    assert path.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CdcFlowError, match="spark.checkpoint.dir"):
        create_temp_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "example")
