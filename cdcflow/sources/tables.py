"""Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails, and Spark rejects the
write when the new rows are derived from the old. Instead, every write goes to a new directory,
and a small numbered manifest, written last, lists the directories that make up the table::

    <table>/data/<random>/part-*.parquet
    <table>/_generations/000000000007.json

A manifest lists directories, never the files within them. A failed job leaves the previous
generation current, and previously read DataFrames keep returning the same rows.

This module never deletes data; :meth:`StoredTable.unused_files` lists files eligible for cleanup.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.errors import ConcurrentChangeError, TableNotFoundError
from cdcflow.sources.files import FileSystem, escape_glob
from cdcflow.sources.frames import conform_to_schema, create_empty_df, create_local_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TablePart(NamedTuple):
    """A Parquet directory or file that belongs to a table.

    ``covers`` is the partition or version range it contains. ``own_layout`` is true if the
    directory is partitioned or was written by a streaming file sink; Spark only recognizes those
    layouts when the directory is read on its own.
    """

    path: str
    covers: tuple = ()
    own_layout: bool = False


@dataclasses.dataclass(frozen=True)
class Generation:
    """An immutable snapshot of a table's state.

    ``identity`` changes when the table is dropped and recreated. ``notes`` holds writer progress
    metadata, committed atomically with the data. ``outcome_of`` lets a job recognize a generation
    it committed; unlike ``notes``, it is not inherited by later generations.
    """

    identity: str
    schema: StructType
    parts: tuple[TablePart, ...] = ()
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    outcome_of: str | None = None


class StoredTable:
    """A path-based table that supports concurrent appends but only one rewrite at a time."""

    # Maximum number of hash partitions that merges create, which bounds the manifest size.
    max_partitions = 4096

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self._last_read: tuple[int, Generation | None] = (0, None)

    def exists(self) -> bool:
        return self._latest()[1] is not None

    def was_created(self) -> bool:
        """Return whether a stored table was ever created at this path, even if since dropped."""
        return self._latest()[0] > 0

    def current(self) -> Generation:
        """Return the current generation, for consistent reads or as the base of a commit."""
        generation = self._latest()[1]
        if generation is None:
            raise TableNotFoundError(f"there is no table at {self.path}")
        return generation

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed with its data."""
        return self.current().notes.get(name, default)

    def read(self) -> DataFrame:
        """Read the current generation. Later writes do not affect the returned DataFrame."""
        generation = self.current()
        return self.read_parts(generation.parts, generation.schema)

    def refresh(self) -> None:
        """Make streaming appends visible to the session's readers. No-op for path-based tables."""

    def read_parts(self, parts: Sequence[TablePart], schema: StructType) -> DataFrame:
        """Read the given parts. Columns missing from their files are null."""
        dfs = [
            self.spark.read.schema(schema).parquet(part.path).select(*schema.names)
            for part in parts
            if part.own_layout
        ]
        if paths := [escape_glob(part.path) for part in parts if not part.own_layout]:
            dfs.append(
                self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
            )
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )

    def create(self, schema: StructType, location: str | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        The table starts empty, or with the external Parquet data at ``location``, which is read
        in place and never modified.
        """
        generation_no, generation = self._latest()
        if generation is not None:
            return False
        parts = ()
        if location is not None:
            fs = FileSystem(self.spark, location)
            own_layout = fs.last_name(location, "{*=*,_spark_metadata}") is not None
            parts = (TablePart(fs.qualified(location), own_layout=own_layout),)
        return self._point(
            generation_no + 1, Generation(uuid.uuid4().hex, schema.toNullable(), parts)
        )

    def drop(self) -> None:
        """Drop the table if it exists, along with its progress metadata."""
        while (latest := self._latest())[1] is not None:
            self._point(latest[0] + 1, None)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Replace the data and schema, creating the table if needed. ``df`` may read the table."""
        self._replace_all(self._latest(), self.write(df), df.schema, notes)

    def take_over(self, parts: Iterable[TablePart], schema: StructType) -> None:
        """Like :meth:`overwrite`, but move newly written directories in instead of copying them."""
        latest, moved_parts = self._latest(), []
        self.files.make_folder(f"{self.path}/data")
        for part in parts:
            moved_parts.append(part._replace(path=self._new_folder()))
            self.files.move(part.path, moved_parts[-1].path)
        self._replace_all(latest, moved_parts, schema, {})

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to the table atomically."""
        self.replace(self.current(), (), df, **notes)

    def replace(
        self,
        base_gen: Generation,
        parts: Iterable[TablePart],
        df: DataFrame,
        **notes: Any,
    ) -> None:
        """Replace the given parts of ``base_gen`` with ``df``, keeping all other parts."""
        self.switch(
            base_gen,
            add=self.write(conform_to_schema(df, base_gen.schema)),
            remove=parts,
            **notes,
        )

    def pack(
        self, base_gen: Generation, parts: Sequence[TablePart], files: int
    ) -> None:
        """Compact the given parts. ``files`` is the approximate number of output files."""
        self.replace(
            base_gen, parts, self.read_parts(parts, base_gen.schema).repartition(files)
        )

    def write(self, df: DataFrame) -> list[TablePart]:
        """Stage rows in a new data directory, invisible until :meth:`switch` commits them."""
        data_dir = self._new_folder()
        df.write.parquet(data_dir)
        return [TablePart(data_dir)]

    def switch(
        self,
        base_gen: Generation,
        *,
        add: Iterable[TablePart] = (),
        remove: Iterable[TablePart] = (),
        schema: StructType | None = None,
        outcome_of: str | None = None,
        **notes: Any,
    ) -> None:
        """Commit part, metadata or schema changes as a new generation, with optimistic concurrency.

        Concurrent appends since ``base_gen`` are preserved. Raises :class:`ConcurrentChangeError`
        if another job dropped the table, replaced a part in ``remove`` or changed any of ``notes``.
        """
        add, remove = tuple(add), set(remove)
        while True:
            generation_no, current = self._latest()
            if (
                current is None
                or current.identity != base_gen.identity
                or not remove.issubset(current.parts)
                or any(
                    current.notes.get(name) != base_gen.notes.get(name)
                    for name in notes
                )
            ):
                raise ConcurrentChangeError(
                    f"another job changed {self.path}; run this one again"
                )
            parts = (*(part for part in current.parts if part not in remove), *add)
            merged_notes = {**current.notes, **notes}
            commit_tag = outcome_of if current == base_gen else None
            new_gen = Generation(
                current.identity,
                schema or current.schema,
                parts,
                merged_notes,
                commit_tag,
            )
            if self._point(generation_no + 1, new_gen):
                return

    def unused_files(self) -> DataFrame:
        """List the table's own data files that the current generation does not reference.

        Active readers and writers may still need recent files. Before deleting them, wait for
        all jobs that were running at the time of the listing to finish.
        """
        active_paths = (
            [part.path for part in self.current().parts] if self.exists() else []
        )
        is_unused = F.lit(True)
        for depth in {path.count("/") + 1 for path in active_paths}:
            is_unused &= ~F.substring_index("path", "/", depth).isin(active_paths)
        return list_data_files(
            self.spark, self.files.find(self.path, "data"), is_unused
        )

    def write_split(
        self, df: DataFrame, partition_cols: Mapping[str, Column], gather: bool = True
    ) -> list[TablePart]:
        """Like :meth:`write`, but partitioned by ``partition_cols``. Files keep all data columns.

        ``gather`` rebalances by those columns first. Without it, every task writes a file to
        every partition directory.
        """
        data_dir = self._new_folder()
        df = df.withColumns(dict(partition_cols))
        if gather:
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(data_dir)
        paths = self.files.find(
            data_dir, "/".join(f"{name}=*" for name in partition_cols)
        )
        return [
            TablePart(
                path,
                tuple(
                    map(
                        _unescape_partition_value,
                        path.split("/")[-len(partition_cols) :],
                    )
                ),
            )
            for path in paths
        ]

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def _replace_all(
        self,
        latest: tuple[int, Generation | None],
        parts: Sequence[TablePart],
        schema: StructType,
        notes: Mapping[str, Any],
    ) -> None:
        generation_no = latest[0]
        base_gen = latest[1] or Generation(uuid.uuid4().hex, schema)
        new_gen = Generation(
            base_gen.identity,
            schema.toNullable(),
            tuple(parts),
            {**base_gen.notes, **notes},
        )
        if not self._point(generation_no + 1, new_gen):
            raise ConcurrentChangeError(
                f"another job changed {self.path}; run this one again"
            )

    def _latest(self) -> tuple[int, Generation | None]:
        """Load the latest manifest. Once one is cached, probe for newer ones instead of listing."""
        latest = self._last_read
        generation_no = latest[0]
        if not (generation_no and self.files.exists(self._pointer(generation_no))):
            manifest_name = self.files.last_name(f"{self.path}/_generations", "*.json")
            if manifest_name is None:
                return 0, None
            generation_no = int(manifest_name.removesuffix(".json"))
        while self.files.exists(self._pointer(generation_no + 1)):
            generation_no += 1
        if generation_no != latest[0]:
            latest = generation_no, self._parse(
                self.files.read_text(self._pointer(generation_no))
            )
            self._last_read = latest
        return latest

    def _point(self, generation_no: int, generation: Generation | None) -> bool:
        created = self.files.create_text(
            self._pointer(generation_no), self._format(generation)
        )
        if created:
            self._last_read = (generation_no, generation)
        return created

    def _pointer(self, generation_no: int) -> str:
        return f"{self.path}/_generations/{generation_no:012d}.json"

    def _format(self, generation: Generation | None) -> str:
        """Serialize a manifest to JSON. Internal paths are relative so the table can be moved."""
        if generation is None:
            return json.dumps(None)
        root = f"{self.path}/"
        parts = [
            (
                part._replace(path=f"./{part.path[len(root) :]}")
                if part.path.startswith(root)
                else part
            )
            for part in generation.parts
        ]
        manifest = {
            **vars(generation),
            "schema": generation.schema.jsonValue(),
            "parts": parts,
        }
        return json.dumps(manifest)

    def _parse(self, text: str) -> Generation | None:
        if (manifest := json.loads(text)) is None:
            return None
        parts = tuple(
            TablePart(
                self.path + path[1:] if path.startswith("./") else path,
                tuple(covers),
                own_layout,
            )
            for path, covers, own_layout in manifest["parts"]
        )
        schema = StructType.fromJson(manifest["schema"])
        return Generation(**{**manifest, "schema": schema, "parts": parts})


class PartitionedTable(StoredTable):
    """A table partitioned by the values of the ``by`` columns instead of by key hash.

    Partitions are identified by the string value of the first column, and can be read and replaced
    independently. ``computed`` gives expressions for partition columns not stored in the table.
    ``gather`` is passed to :meth:`write_split`; the shuffle is not worthwhile for only two or
    three partitions.
    """

    max_partitions = 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str],
        computed: Mapping[str, Column] | None = None,
        gather: bool = True,
    ) -> None:
        super().__init__(spark, path)
        self.by, self.gather = tuple(by), gather
        self.labels = {name: (computed or {}).get(name, F.col(name)) for name in by}

    def write(self, df: DataFrame) -> list[TablePart]:
        partition_cols = {
            f"for_{name}": F.url_encode(col.cast("string"))
            for name, col in self.labels.items()
        }
        return self.write_split(df, partition_cols, self.gather)

    def pack(
        self, base_gen: Generation, parts: Sequence[TablePart], files: int
    ) -> None:
        self.replace(
            base_gen,
            parts,
            cluster_by_range(self.read_parts(parts, base_gen.schema), self.by, files),
        )

    def read_partitions(
        self, generation: Generation, values: Iterable[object]
    ) -> DataFrame:
        """Read the given partitions without listing any other directories."""
        return self.read_parts(self.parts_of(generation, values), generation.schema)

    def replace_partitions(
        self,
        base_gen: Generation,
        values: Iterable[object],
        df: DataFrame,
        **notes: Any,
    ) -> None:
        """Replace the given partitions with ``df``. Rows for other partitions are appended."""
        self.replace(base_gen, self.parts_of(base_gen, values), df, **notes)

    def parts_of(
        self, generation: Generation, values: Iterable[object]
    ) -> list[TablePart]:
        """Return the parts that belong to the given partitions."""
        if not all(part.covers for part in generation.parts):
            raise ValueError(f"{self.path} was not written in partitions of {self.by}")
        partition_values = {str(value) for value in values}
        return [part for part in generation.parts if part.covers[0] in partition_values]


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Evenly range-partition and sort file-backed rows, salting by row ID to split skewed keys."""
    salted_df = df.withColumn("_row_id", F.monotonically_increasing_id())
    partitioned_df = salted_df.repartitionByRange(num_partitions, *columns, "_row_id")
    return partitioned_df.drop("_row_id").sortWithinPartitions(*columns)


def list_data_files(
    spark: SparkSession, directories: Sequence[str], condition: Column | str = "true"
) -> DataFrame:
    """Recursively list ``file_path`` and ``file_size``, filtered by a ``condition`` on ``path``."""
    if not directories:
        return create_local_df(spark, [], "file_path string, file_size long")
    return (
        spark.read.format("binaryFile")
        .load(
            [escape_glob(directory) for directory in directories],
            recursiveFileLookup=True,
        )
        .filter(condition)
        .select("_metadata.file_path", "_metadata.file_size")
    )


def _unescape_partition_value(folder_name: str) -> str:
    """Decode a partition directory's value, reversing Spark's escaping and then our URL encoding."""
    value = folder_name.partition("=")[2]
    return "" if value == NULL_PARTITION else unquote_plus(unquote(value))
