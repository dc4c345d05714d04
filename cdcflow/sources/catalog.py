"""Session catalog tables, usable as targets for any job that writes a stored table."""

from __future__ import annotations

import dataclasses
import hashlib
import json
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from cdcflow.errors import CdcFlowError, TableNotFoundError
from cdcflow.sources.files import FileSystem
from cdcflow.sources.tables import Generation, TablePart, StoredTable

STATE_PROPERTY = "cdcflow.state"


class CatalogTable(StoredTable):
    """An external Parquet table, readable by name in SQL or by location from other tools.

    The table location replaces the pointer file: each write goes to a new directory under ``path``
    (in the warehouse by default) and is committed with ``ALTER TABLE ... SET LOCATION``. Because
    one directory holds exactly the current rows, a merge rewrites the whole table, and a stream
    can only write to an otherwise empty table. Job metadata is stored in a table property, keyed
    by location.

    Concurrent writers are not supported. As with other stored tables, files are never deleted.
    """

    max_partitions = 1

    def __init__(self, spark: SparkSession, name: str, path: str | None = None) -> None:
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        super().__init__(
            spark,
            path or f"{warehouse_dir}/cdcflow/{quote(self.name.lower(), safe='')}",
        )

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            raise TableNotFoundError(f"there is no table named {self.name}")
        self.refresh()
        return self.spark.table(self.name)

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def _latest(self) -> tuple[int, Generation | None]:
        if (table_info := self._describe()) is None:
            return 0, None
        location = table_info["location"]
        schema = self.spark.table(self.name).schema
        if (state := _parse_states(table_info).get(location)) is None:
            if table_info.get("provider") != "parquet" or table_info.get(
                "partition_columns"
            ):
                raise CdcFlowError(f"{self.name} is not an unpartitioned Parquet table")
            parts = (
                (TablePart(location, own_layout=True),) if self._size(location) else ()
            )
            return 1, Generation(
                hashlib.md5(location.encode()).hexdigest(), schema, parts
            )
        generation = self._parse(state["generation"])
        # Direct SQL writes since the last commit invalidate the job completion marker.
        outcome_of = (
            generation.outcome_of if state["size"] == self._size(location) else None
        )
        parts = generation.parts or (
            (TablePart(location),) if self._size(location) else ()
        )
        return 1, dataclasses.replace(
            generation, schema=schema, parts=parts, outcome_of=outcome_of
        )

    def _point(self, sequence_number: int, generation: Generation | None) -> bool:
        table_info = self._describe()
        if generation is None:
            self._drop(table_info)
            return True
        generation = self._in_one_folder(generation)
        location = (
            generation.parts[0].path if generation.parts else self._empty_folder()
        )
        states = {
            location: {
                "generation": self._format(generation),
                "size": self._size(location),
            }
        }
        schema_ddl = generation.schema.toDDL()
        if (
            table_info is not None
            and self.spark.table(self.name).schema.toDDL() == schema_ddl
        ):
            current_location = table_info["location"]
            states = {
                current_location: _parse_states(table_info).get(current_location),
                **states,
            }
            self._alter(f"SET TBLPROPERTIES {_format_state_property(states)}")
            self._alter(f"SET LOCATION {_quote_sql_string(location)}")
        else:
            self._drop(table_info)
            self.spark.sql(
                f"CREATE TABLE {self._identifier} ({schema_ddl}) USING parquet "
                f"LOCATION {_quote_sql_string(location)} TBLPROPERTIES {_format_state_property(states)}"
            )
        return True

    def _in_one_folder(self, generation: Generation) -> Generation:
        parts = generation.parts
        owned_parts = [part for part in parts if part.path.startswith(f"{self.path}/")]
        if len(parts) == len(owned_parts) <= 1:
            return generation
        if any(part.own_layout for part in owned_parts):
            raise CdcFlowError(
                f"{self.name} cannot hold a stream's rows together with others"
            )
        rewritten_parts = self.write(self.read_parts(parts, generation.schema))
        return dataclasses.replace(generation, parts=tuple(rewritten_parts))

    def _drop(self, table_info: dict | None) -> None:
        if table_info is not None:
            if table_info["type"] == "MANAGED":
                # Dropping a managed table deletes its location, so repoint it to keep the data.
                self._alter(f"SET LOCATION {_quote_sql_string(self._empty_folder())}")
            self.spark.sql(f"DROP TABLE {self._identifier}")

    def _describe(self) -> dict | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        (row,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier} AS JSON"
        ).collect()
        table_info = json.loads(row[0])
        if "location" not in table_info:
            raise CdcFlowError(f"{self.name} is a view, which cannot be written")
        location = FileSystem(self.spark, table_info["location"]).qualified(
            table_info["location"]
        )
        return {**table_info, "location": location}

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._identifier} {clause}")

    def _empty_folder(self) -> str:
        self.files.make_folder(directory := self._new_folder())
        return directory

    def _size(self, location: str) -> int:
        fs = FileSystem(self.spark, location)
        return fs.size(location) if fs.exists(location) else 0

    @property
    def _identifier(self) -> str:
        return f"IDENTIFIER({_quote_sql_string(self.name)})"


def _parse_states(table_info: dict) -> dict[str, dict | None]:
    return json.loads(table_info.get("table_properties", {}).get(STATE_PROPERTY, "{}"))


def _format_state_property(states: dict[str, dict | None]) -> str:
    return f"({_quote_sql_string(STATE_PROPERTY)} = {_quote_sql_string(json.dumps(states))})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
