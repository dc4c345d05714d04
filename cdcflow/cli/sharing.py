"""Commands that operate on multiple shared tables."""

from cdcflow.cli.registry import command
from cdcflow.operators.shares import compute_sync_lag
from cdcflow.plans import shares
from cdcflow.schema import ROUTE_KEY
from cdcflow.sources.deliveries import DeliveryStore
from cdcflow.sources.opening import open_feed, read_rows
from cdcflow.sources.tables import StoredTable


@command("list-tables")
def _list_tables(spark, name, grants, catalog):
    """List the shares, schemas and tables that recipient --name can read."""
    return shares.list_tables(name, read_rows(spark, grants), read_rows(spark, catalog))


@command("sync-share")
def _sync_share(spark, name, grants, catalog, feed, replica, key=ROUTE_KEY):
    """Sync each table whose feed recipient --name can read, from its own high-water mark."""
    inputs = [read_rows(spark, path) for path in (grants, catalog, feed)]
    return shares.sync_recipient(
        name, *inputs, shares.open_partitioned_table(spark, replica), key
    )


@command("lag")
def _lag(spark, catalog, feed, replica, key=ROUTE_KEY):
    """List the replica high-water mark and sync backlog for each shared table."""
    return compute_sync_lag(
        *(read_rows(spark, path) for path in (catalog, feed, replica)), key
    )


@command("widen")
def _widen(spark, feed, replica):
    """Add new source columns to a replica's schema without rewriting its data."""
    return shares.add_new_columns(
        open_feed(spark, feed).read(), StoredTable(spark, replica)
    )


@command("recover-resets")
def _recover_resets(spark, feed, replica, key=ROUTE_KEY):
    """Rebuild the replicas of shared tables whose commit versions were reset by the sender."""
    replicas = shares.open_partitioned_table(spark, replica)
    return shares.recover_reset_tables(read_rows(spark, feed), replicas, key)


@command("repair")
def _repair(spark, feed, replica, destination, key=ROUTE_KEY):
    """Repair shared table replicas from their feeds and record the repairs applied."""
    replicas = shares.open_partitioned_table(spark, replica)
    repairs_table = StoredTable(spark, destination)
    shares.repair_replicas(read_rows(spark, feed), replicas, key, repairs_table)
    return repairs_table.read()


@command("deliver")
def _deliver(spark, grants, catalog, feed, destination, key=ROUTE_KEY):
    """Export the current rows of each recipient's granted tables."""
    inputs = [read_rows(spark, path) for path in (grants, catalog, feed)]
    shares.deliver(*inputs, key, DeliveryStore(spark, destination))
