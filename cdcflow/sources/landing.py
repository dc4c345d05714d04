"""Readers for the CSV files in a sender's landing directory.

The first line of each file is always skipped as the header, and fields are mapped to the declared
schema by position. Lines that are empty or all spaces are skipped, fields are not trimmed, and a
quoted field may contain commas and ``\\"``. Missing, empty and unparsable fields become null, and
extra fields are ignored. Records never span lines, so Spark can split a large file across tasks.

Spark's CSV file reader treats the first non-blank line as the header, drops tab-only lines and
fails on very wide lines. Files are therefore read as text, and each line is then parsed as CSV.

An *upload* is either a single file or a ``<name>.csv`` directory of ``part-*`` files that each
have a header, as produced by distributed writers. Uploads must be fully written before they are
moved into the landing directory.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cdcflow.errors import HiddenUploadWarning
from cdcflow.functions.text import parse_csv_field
from cdcflow.sources.files import FileSystem

FILE_ID_COL = "landing_file_id"

MAX_COLUMNS = 20_000
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "maxColumns": str(MAX_COLUMNS),
}
CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+")?+[^,]*+'

# By default, a file stream ignores files over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    with_file_id: bool = False,
) -> DataFrame:
    """Read a landing directory or a list of CSV files using the given schema."""
    if isinstance(paths, str):
        report_hidden_uploads(spark, paths)
    df = _parse_records(spark.read.text(paths, recursiveFileLookup=True), schema)
    return df if with_file_id else df.drop(FILE_ID_COL)


def stream_csv(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Stream parsed CSV rows with their source file ID, processing new files oldest first."""
    report_hidden_uploads(spark, landing_dir)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return _parse_records(reader.text(landing_dir, recursiveFileLookup=True), schema)


def report_hidden_uploads(spark: SparkSession, landing_dir: str) -> list[str]:
    """Warn about uploads that Spark treats as hidden, and return their paths.

    Spark ignores names that start with an underscore or a dot. Dot-prefixed names and anything in
    a ``_temporary`` directory are not reported, since by convention they are in-progress uploads.
    """
    fs, hidden_paths, dir_glob = FileSystem(spark, landing_dir), [], ""
    while fs.last_name(landing_dir, f"{dir_glob}*") is not None:
        for pattern in ("_*.[cC][sS][vV]", "_*/*.[cC][sS][vV]"):
            hidden_paths += fs.find(landing_dir, dir_glob + pattern)
        dir_glob += "*/"
    if hidden_paths := [path for path in hidden_paths if "/_temporary/" not in path]:
        message = f"{len(hidden_paths)} uploads are not read until they lose their leading underscore"
        warnings.warn(
            f"{message}: {', '.join(hidden_paths[:10])}",
            HiddenUploadWarning,
            stacklevel=2,
        )
    return hidden_paths


def stream_parquet(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Stream Parquet files from a directory, including late-arriving files."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true",
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
    return reader.parquet(input_dir)


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each file's ``file_path``, ID, ``upload`` and ``modified_ms`` without opening it.

    A scan returns no row for a zero-byte file, so paths are taken from Spark's file listing
    without leaving the JVM. ``modified_ms`` is null for zero-byte files.
    """
    scan_df = spark.read.format("binaryFile").load(
        landing_dir, recursiveFileLookup=True
    )
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toList()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    mtimes_df = scan_df.select(
        _normalize_uri("_metadata.file_path").alias("file_path"),
        F.unix_millis("modificationTime").alias("modified_ms"),
    )
    return (
        paths_df.select(_normalize_uri("value").alias("file_path"), _file_id("value"))
        .join(mtimes_df, "file_path", "left")
        .withColumn(
            "upload", F.regexp_replace("file_path", r"(?<=\.csv)/part-[^/]*\z", "")
        )
    )


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory as raw lines: ``file_path, modified_at, line_no, line_text``.

    Large files are split across tasks, so lines are numbered within each block and then offset by
    the line counts of the preceding blocks, which are computed in a first pass.
    """
    report_hidden_uploads(spark, landing_dir)
    lines_df = spark.read.text(landing_dir, recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .count()
        .withColumn("lines_before", F.sum("count").over(file_window) - F.col("count"))
    )
    block_line_no = F.row_number().over(
        Window.partitionBy("file_path", "block").orderBy("position")
    )
    return (
        lines_df.withColumn("position", F.monotonically_increasing_id())
        .join(offsets_df, ["file_path", "block"])
        .withColumn("line_no", F.col("lines_before") + block_line_no)
        .select("file_path", "modified_at", "line_no", "line_text")
    )


def is_data_line() -> Column:
    """Return a predicate matching raw lines that are neither headers nor blank."""
    return (F.col("line_no") != 1) & _is_non_blank()


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines from :func:`read_lines`, adding typed columns and a ``verdict``.

    ``verdict`` is the validation status: ``field_count`` if the line has too few or too many
    fields, ``bad_<column>`` for the first field that fails to parse as its type, otherwise ``ok``.
    """
    return _parse_csv_fields(lines_df.filter(is_data_line()), schema)


def _parse_csv_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*schema.names, "_malformed"]]
    )
    fields = F.col("_fields")
    line = F.col("line_text")
    typed_cols = {
        field.name: parse_csv_field(fields[field.name], field.dataType)
        for field in schema
    }
    status = F.when(fields["_malformed"].isNotNull(), "field_count")
    for name in schema.names:
        status = status.when((fields[name] != "") & F.col(name).isNull(), f"bad_{name}")
    # If a line might exceed maxColumns, truncate it after the comma following the last schema field.
    truncated = F.regexp_replace(
        line, rf"(?s)\A((?:{CSV_FIELD_PATTERN},){{{len(schema)}}}).*", "$1"
    )
    line = F.when(F.octet_length(line) < MAX_COLUMNS, line).otherwise(truncated)
    # Wrapping from_csv in explode stops downstream filters from re-parsing on every reference.
    parsed_fields = F.explode(
        F.array(F.from_csv(line, raw_schema.toDDL(), CSV_DIALECT))
    )
    return (
        lines_df.withColumn("_fields", parsed_fields)
        .withColumns(typed_cols)
        .withColumn("verdict", status.otherwise("ok"))
        .drop("_fields")
    )


def _parse_records(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a batch or streaming text DataFrame into typed rows with file IDs.

    Streaming has no row position expression, so headers are dropped from Arrow batches instead.
    A task reads each file block in order, and the header is the first row of the block at offset 0.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id = None
        for batch in filter(len, batches):
            file_ids = batch["starting"]
            previous_ids = pa.concat_arrays(
                [pa.array([last_id], pa.int64()), file_ids[:-1]]
            )
            is_same_file = pc.equal(file_ids, previous_ids).fill_null(False)
            last_id = file_ids[-1].as_py()
            yield batch.drop_columns("starting").filter(
                pc.or_(file_ids.is_null(), is_same_file)
            )

    file_id = _file_id("_metadata.file_path")
    first_block_file_id = F.when(
        F.col("_metadata.file_block_start") == 0, file_id
    ).alias("starting")
    lines_df = text_df.select(
        first_block_file_id, file_id, F.col("value").alias("line_text")
    )
    lines_df = lines_df.mapInArrow(
        drop_headers, f"{FILE_ID_COL} long, line_text string"
    )
    return _parse_csv_fields(lines_df.filter(_is_non_blank()), schema).select(
        *schema.names, FILE_ID_COL
    )


def _is_non_blank() -> Column:
    return F.trim("line_text") != ""


def _normalize_uri(uri_col: str) -> Column:
    """Normalize ``:///`` to ``:/``, since Spark uses both forms for URIs without a host."""
    return F.replace(uri_col, F.lit(":///"), F.lit(":/"))


def _file_id(uri_col: str) -> Column:
    """Return a 64-bit hash of the file path, which is cheaper to store per row than the path."""
    return F.xxhash64(_normalize_uri(uri_col)).alias(FILE_ID_COL)
