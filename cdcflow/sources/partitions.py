"""Hash partitioning of a stored table by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.schema import Key
from cdcflow.settings import PARTITION_BYTES
from cdcflow.sources.files import FileSystem
from cdcflow.sources.tables import Generation, TablePart, StoredTable


class HashPartitions:
    """A view of a table generation as ``count`` hash partitions, a power of two based on its size.

    A part covers ``(remainder, modulus, key)`` if ``hash(key) % modulus == remainder`` for all its
    rows. Any other part, such as external or appended data, may contain any key.
    """

    def __init__(self, table: StoredTable, generation: Generation, key: Key) -> None:
        self._table, self._parts = table, generation.parts
        self._fields = [generation.schema[name] for name in key.columns]
        self._key = ",".join(field.simpleString() for field in self._fields)
        self._divisors = {
            part.covers[1] for part in generation.parts if self._is_hashed(part)
        }
        self.count = max(self._divisors, default=1)
        if self.count < table.max_partitions:
            size = sum(
                FileSystem(table.spark, part.path).size(part.path)
                for part in generation.parts
            )
            target_count = 2 ** (size // PARTITION_BYTES.get(table.spark)).bit_length()
            self.count = min(max(self.count, target_count), table.max_partitions)

    @property
    def can_prune(self) -> bool:
        """Whether :meth:`holding` can prune parts, which requires it to scan the keys."""
        return bool(self._divisors)

    def holding(self, keys_df: DataFrame) -> list[TablePart]:
        """Return the parts that may contain any of the given keys."""
        if not self.can_prune:
            return list(self._parts)
        buckets = [
            row[0] for row in keys_df.select(self._number()).distinct().collect()
        ]
        targets = {
            (bucket % modulus, modulus)
            for bucket in buckets
            for modulus in self._divisors
        }
        return [
            p for p in self._parts if not self._is_hashed(p) or p.covers[:2] in targets
        ]

    def write(self, df: DataFrame) -> list[TablePart]:
        """Like :meth:`StoredTable.write`, but write one part per hash partition."""
        if self.count == 1:
            return self._table.write(df)
        parts = self._table.write_split(df, {"for_key_hash": self._number()})
        return [
            TablePart(path, (int(bucket), self.count, self._key))
            for path, (bucket,), _ in parts
        ]

    def _number(self) -> Column:
        """Return a row's hash bucket, casting keys to the table's types so changes hash the same."""
        key_cols = [
            F.col(field.name).try_cast(field.dataType) for field in self._fields
        ]
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.count))

    def _is_hashed(self, part: TablePart) -> bool:
        return part.covers[2:] == (self._key,)
