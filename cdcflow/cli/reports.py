"""Read-only reporting commands."""

from cdcflow.audits.feeds import find_integrity_violations
from cdcflow.audits.landing import audit_files
from cdcflow.audits.replicas import reconcile
from cdcflow.cli.registry import command
from cdcflow.errors import CdcFlowError
from cdcflow.operators.feed import preview
from cdcflow.operators.history import table_as_of
from cdcflow.queries.catalog import discover_queries
from cdcflow.schema import ORIGIN_KEY, TRAFFIC_SCHEMA
from cdcflow.sources.landing import read_lines
from cdcflow.sources.opening import open_feed, read_rows


@command("show")
def _show(spark, table, sql="SELECT * FROM t"):
    """Show a stored table, a publication's snapshot or plain Parquet, or query it with --sql."""
    read_rows(spark, table).createOrReplaceTempView("t")
    return spark.sql(sql)


@command("preview")
def _preview(spark, feed, key=ORIGIN_KEY):
    """Show a feed's first five changes."""
    return preview(open_feed(spark, feed).read(), key)


@command("as-of")
def _as_of(spark, feed, commits, instant, key=ORIGIN_KEY):
    """Reconstruct the keyed table as of a given timestamp."""
    return table_as_of(
        open_feed(spark, feed).read(), read_rows(spark, commits), key, instant
    )


@command("audit-landing")
def _audit_landing(spark, landing, schema=TRAFFIC_SCHEMA):
    """Check landing files for invalid headers, missing data and duplicate uploads."""
    return audit_files(read_lines(spark, landing), schema)


@command("audit-feed")
def _audit_feed(spark, feed, key=ORIGIN_KEY):
    """Check a feed for invalid types, unpaired images, duplicates and orphan deletes/preimages."""
    return find_integrity_violations(open_feed(spark, feed).read(), key)


@command("reconcile")
def _reconcile(spark, source, replica, key=ORIGIN_KEY):
    """List the keys on which a replica has drifted from a snapshot."""
    return reconcile(read_rows(spark, source), read_rows(spark, replica), key)


@command("list-queries")
def _list_queries(spark):
    """List the traffic dataset queries and their descriptions."""
    queries = discover_queries().items()
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries
    )


@command("query")
def _query(spark, name, data):
    """Run a query on the traffic dataset, such as --name incremental_sync."""
    if (query := discover_queries().get(name)) is None:
        raise CdcFlowError(f"there is no query {name}; see list-queries")
    return query(spark, data)
