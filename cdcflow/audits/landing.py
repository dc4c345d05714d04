"""Validation of landing files before they are published."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.functions.compare import rows_checksum
from cdcflow.sources.landing import is_data_line


def audit_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per file with ``header_ok``, the ``data_lines`` count and ``copy_of``.

    Fields are mapped by position, so a header that does not match the schema indicates misread
    columns. For a duplicate file, ``copy_of`` is the first path in sort order with identical lines
    at the same line numbers; otherwise it is null. Files are compared using a sum of per-line
    checksums, which avoids reassembling their contents.
    """
    header_pattern = rf"(?i)\A{re.escape(','.join(schema.names))}\z"
    is_valid_header = (F.col("line_no") == 1) & F.col("line_text").rlike(header_pattern)
    original_path = F.min("file_path").over(Window.partitionBy("_checksum"))
    return (
        lines.groupBy("file_path")
        .agg(
            F.bool_or(is_valid_header).alias("header_ok"),
            F.count_if(is_data_line()).alias("data_lines"),
            rows_checksum(["line_no", "line_text"]).alias("_checksum"),
        )
        .withColumn(
            "copy_of", F.when(original_path < F.col("file_path"), original_path)
        )
        .drop("_checksum")
    )
