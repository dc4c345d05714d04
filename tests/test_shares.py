"""Tests for jobs that span multiple shared tables and for tables derived from change feeds."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from cdcflow.operators.history import validity_periods
from cdcflow.plans import derived, shares
from cdcflow.plans.derived import Scd2History, MaterializedJoinView
from cdcflow.queries.history import VALIDITY_PERIODS_SQL
from cdcflow.queries.shares import ENRICHED_ROUTES_SQL, WIDENED_REPLICAS_SQL
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY, ROUTE_KEY
from cdcflow.sources.datasets import TABLE_SCHEMAS
from cdcflow.sources.deliveries import DeliveryStore
from cdcflow.sources.frames import create_local_df
from tests.comparison import assert_matches_sql
from tests.helpers import to_multiset, stopped_before_switch, create_stored_feed


@pytest.fixture
def work(spark, awkward_data):
    return Workspace(spark, awkward_data)


@pytest.fixture
def replicas(spark, work):
    table = shares.open_partitioned_table(spark, work.path("replicas"))
    table.overwrite(work.read("route_replica"))
    return table


@pytest.fixture
def catalog(spark):
    rows = [
        (1, "s", "air", "one", True),
        (1, "t", "air", "one", False),
        (2, "t", "sea", "two", True),
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["share_tables"])


def make_grants_df(spark, *rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS["share_grants"])


def rewritten_table_ids(state_before, replicas):
    return {
        int(part.covers[0])
        for part in set(state_before.parts) ^ set(replicas.current().parts)
    }


def test_recipient_lists_only_tables_in_granted_shares(spark, catalog):
    tables_df = shares.list_tables(
        "desk", make_grants_df(spark, ("desk", "t"), ("Desk", "s")), catalog
    )
    assert to_multiset(tables_df.select("full_name", "with_feed")) == to_multiset(
        [("t.air.one", False), ("t.sea.two", True)]
    )


def test_schema_evolution_is_metadata_only_and_interrupted_sync_resumes(work, replicas):
    feed_df = work.read("route_feed")
    state_before = replicas.current()
    assert shares.add_new_columns(feed_df, replicas) == ["remark"]
    assert shares.add_new_columns(feed_df, replicas) == []
    assert not rewritten_table_ids(state_before, replicas)

    with stopped_before_switch(replicas, after=1):
        shares.sync_tables(feed_df, replicas, ROUTE_KEY, tables_per_job=2)
    assert rewritten_table_ids(state_before, replicas) == {1, 2}
    shares.sync_tables(feed_df, replicas, ROUTE_KEY, tables_per_job=2)
    assert_matches_sql(replicas.read(), work.data_dir, WIDENED_REPLICAS_SQL)


def test_only_reset_table_is_reported_and_rebuilt(work, replicas):
    feed_df = work.read("route_feed")
    state_before = replicas.current()
    assert shares.recover_reset_tables(feed_df, replicas, ROUTE_KEY) == [4]
    assert rewritten_table_ids(state_before, replicas) == {4}
    assert shares.recover_reset_tables(feed_df, replicas, ROUTE_KEY) == []


def test_replica_repair_is_idempotent(work, replicas):
    repairs = work.new_table("repairs")
    shares.repair_replicas(work.read("route_feed"), replicas, ROUTE_KEY, repairs)
    assert set(to_multiset(repairs.read().select("change_type"))) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    shares.repair_replicas(work.read("route_feed"), replicas, ROUTE_KEY, repairs)
    assert repairs.read().isEmpty()


def test_delivery_replaces_partitions_per_recipient_and_table(spark, work, catalog):
    deliveries = DeliveryStore(spark, work.path("deliveries"))
    feed_df = work.read("route_feed")

    def deliver_and_list_partitions(*grants):
        shares.deliver(
            make_grants_df(spark, *grants), catalog, feed_df, ROUTE_KEY, deliveries
        )
        return {
            name: [part.covers for part in deliveries.of(name).current().parts]
            for name in deliveries.recipients()
        }

    partitions = deliver_and_list_partitions(("x", "s"), ("x", "t"), ("../y", "s"))
    assert partitions == {"x": [("1",), ("2",)], "../y": [("1",)]}
    recipient_df = deliveries.of("x").read()
    assert all("/recipient=x/" in path for path in recipient_df.inputFiles())
    assert set(to_multiset(recipient_df.select("recipient_name"))) == {("x",)}
    assert deliver_and_list_partitions(("../y", "t")) == {"../y": [("1",), ("2",)]}


def test_incremental_scd2_load_does_not_rewrite_closed_rows(spark, work):
    feed = work.change_feed()
    history = Scd2History(spark, work.path("history"), ORIGIN_KEY)
    history.load(feed, through=30)
    closed_parts = history.table.parts_of(history.table.current(), ["false"])
    for end_version in (30, 10, 31, 79, 500, None):
        history.load(feed, end_version)
    assert closed_parts and set(closed_parts) < set(history.table.current().parts)
    assert_matches_sql(history.read(), work.data_dir, VALIDITY_PERIODS_SQL)


def test_scd2_window_processes_open_rows_only_for_changed_keys(spark, tmp_path):
    rows = [("a", 1, "insert", 1), ("b", 1, "insert", 1), ("b", 1, "delete", 2)]
    feed = create_stored_feed(spark, tmp_path, rows)
    history = Scd2History(spark, f"{tmp_path}/h", ORIGIN_KEY)
    history.load(feed, through=1)
    windowed_keys = []

    def spy_on_validity_periods(changes_df, key, open_rows_df):
        windowed_keys.extend(row.origin for row in open_rows_df.collect())
        return validity_periods(changes_df, key, open_rows_df)

    with mock.patch.object(derived, "validity_periods", spy_on_validity_periods):
        history.load(feed)
    assert windowed_keys == ["b"]
    assert to_multiset(history.read().select("origin", "to_version")) == to_multiset(
        [("a", None), ("b", 2)]
    )


def test_many_tasks_write_one_file_per_small_table(work, replicas, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    replicas.overwrite(work.read("route_replica").repartition(32))
    assert len(replicas.read().inputFiles()) == len(replicas.current().parts)


def test_join_view_handles_out_of_order_and_duplicate_changes(spark, work):
    view = MaterializedJoinView(
        spark, work.path("view"), ROUTE_KEY, ORIGIN_KEY, ["origin", "destination"]
    )
    routes_df = work.read("route_feed").drop("fare", "carrier", "stops", "remark")
    places_df = work.read("change_feed")
    is_odd = F.col("_commit_version") % 2 == 1
    match_none = F.lit(False)
    for route_filter, place_filter in [
        (is_odd, is_odd),
        (~is_odd, match_none),
        (match_none, ~is_odd),
        (is_odd, is_odd),
    ]:
        view.refresh(routes_df.filter(route_filter), places_df.filter(place_filter))
    assert not view.read().isEmpty()
    assert_matches_sql(view.read(), work.data_dir, ENRICHED_ROUTES_SQL)
