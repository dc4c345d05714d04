"""Change data capture and table replication on Spark.

A sender loads files into a table and publishes its snapshot and change feed. Recipients keep
replicas up to date by full refresh or by merging the latest change per key.
"""

from cdcflow.schema import Key
from cdcflow.sources.catalog import CatalogTable
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.publication import Publication
from cdcflow.sources.tables import PartitionedTable, StoredTable

__all__ = [
    "CatalogTable",
    "Key",
    "PartitionedTable",
    "Publication",
    "StoredFeed",
    "StoredTable",
]
__version__ = "0.2.0"
