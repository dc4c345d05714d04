"""Exact comparison and order-independent checksums of rows with nested values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

EMPTY_CHECKSUM = "0" * 32


def to_comparable(column: Column, data_type: DataType) -> Column:
    """Convert maps in ``column`` to sorted entry arrays so that Spark can compare and sort it.

    Null stays distinct from an empty collection and from a struct of nulls at every nesting level.
    """
    if not _contains_map(data_type):
        return column
    if isinstance(data_type, ArrayType):
        return F.transform(
            column, lambda item: to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        converted = F.transform_values(
            column, lambda _, v: to_comparable(v, data_type.valueType)
        )
        return F.sort_array(F.map_entries(converted))
    fields = [
        to_comparable(column[f.name], f.dataType).alias(f.name)
        for f in data_type.fields
    ]
    return F.when(column.isNotNull(), F.struct(*fields))


def is_distinct_from(left: Column, right: Column, data_type: DataType) -> Column:
    """Test two columns of the same type for null-safe inequality. The result is never null."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))


def rows_checksum(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into a checksum of 32 hex digits.

    Two independent 64-bit row hashes are summed exactly, so partial sums combine in any order
    and duplicate rows do not cancel out. This detects accidental corruption, not tampering.
    """
    # Spark's hashes skip nulls, so null flags are needed to distinguish (null, 1) from (1, null).
    inputs = [expr for name in columns for expr in (F.col(name).isNull(), F.col(name))]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *inputs).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    row_count = F.count("*")
    digest = F.md5(
        F.concat_ws(":", *(agg.cast("string") for agg in (row_count, *hash_sums)))
    )
    return F.when(row_count > 0, digest).otherwise(EMPTY_CHECKSUM)


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type.fields)
    return isinstance(data_type, MapType)
