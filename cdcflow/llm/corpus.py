"""Document keys and helpers for running NumPy code on Arrow batches of documents."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cdcflow.llm.arrays import run_start_mask
from cdcflow.sources.files import FileSystem
from cdcflow.sources.scratch import create_temp_dir

# Non-null key that identifies and orders documents: the id (nulls last) and a hash of the text.
DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"
# Bytes of text that a task processes at a time, unless a single document is larger.
SLICE_BYTES = 1024**2

BatchColumns = Sequence[np.ndarray | pa.Array | list]

_shipped_to = weakref.WeakSet()


def to_keyed_corpus(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, :data:`DOC_KEY` and ``text`` as UTF-8 bytes (empty if null)."""
    key_columns = (
        column.alias(name) for name, column in zip(DOC_KEY, _doc_key_columns(docs))
    )
    return docs.select("doc_id", *key_columns, _text_as_binary(docs).alias("text"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as in :func:`to_keyed_corpus`, for row-wise operators."""
    return docs.select("doc_id", _text_as_binary(docs).alias("text"))


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``keys_df``."""
    conditions = [
        column == keys_df[name] for name, column in zip(DOC_KEY, _doc_key_columns(docs))
    ]
    return docs.join(keys_df, conditions, "left_anti")


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by document key, keeping only the keys in ``keys_df``.

    If duplicates differ in other columns, the row whose values sort first as a string is kept.
    """
    key_columns = (
        column.alias(name) for name, column in zip(DOC_KEY, _doc_key_columns(docs))
    )
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    deduped = (
        docs.select(*key_columns, F.struct("*").alias("row"))
        .groupBy(*DOC_KEY)
        .agg(first_row)
    )
    return deduped.join(keys_df, DOC_KEY, "left_semi").select("row.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_splits(spark: SparkSession, total: int, split_size: int) -> int:
    """Return the number of splits, at least the shuffle partition count to maintain parallelism."""
    return max(get_shuffle_partitions(spark), total // split_size)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of output batches."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    num_partitions: int,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow batch. The caller must bound group sizes.

    Groups are assigned to partitions round-robin by the integer id in ``group_col``. Hash
    partitioning would cause skew, overloading some partitions and leaving others empty.
    """
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])

    return (
        df.repartitionById(num_partitions, group_col)
        .groupBy(group_col)
        .applyInArrow(process_group, schema)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by the columns computed by ``func``."""
    dtypes = dict(df.dtypes)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield [*(batch[name] for name in keep), *func(batch)]

    return map_batches(
        df,
        process_partition,
        ", ".join([*(f"{name} {dtypes[name]}" for name in keep), schema]),
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound a task's memory use."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        offsets = [
            *np.flatnonzero(run_start_mask(cumulative_bytes // slice_bytes)),
            len(batch),
        ]
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def take_doc_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> list[np.ndarray]:
    """Return the batch's :data:`DOC_KEY` columns at ``row_indices``."""
    return [batch[name].to_numpy()[row_indices] for name in DOC_KEY]


def _text_as_binary(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("binary"), F.lit(b""))


def _doc_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1)), F.xxhash64(
        _text_as_binary(docs)
    )


def _to_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    if sc in _shipped_to:
        return
    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package.rglob("*.py"):
            archive.writestr(
                path.relative_to(package.parent).as_posix(), path.read_bytes()
            )
    temp_dir = create_temp_dir(spark, "library")
    fs = FileSystem(spark, temp_dir)
    zip_path = fs.qualified(f"{temp_dir}/{package.name}-{uuid.uuid4().hex}.zip")
    fs.write_bytes(zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_to.add(sc)
