"""Temporary directories on the cluster's shared storage, which survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cdcflow.errors import CdcFlowError
from cdcflow.session import configured
from cdcflow.sources.files import FileSystem

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise CdcFlowError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    return FileSystem(spark, root).make_temporary_folder(root, f"cdcflow-{label}")


class Scratch:
    """Context manager that stores a job's intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._label = label
        self._folder: str | None = None

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        if self._folder is not None:
            FileSystem(self.spark, self._folder).remove_temporary_folder(self._folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as temporary Parquet files and read it back.

        This truncates the lineage, survives executor loss and gives the planner accurate size
        statistics. Upstream shuffle files are no longer needed, so they are cleaned up immediately.
        """
        self._folder = self._folder or create_temp_dir(self.spark, self._label)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with configured(self.spark, {SHUFFLE_CLEANUP_CONF: "true"}):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Like :meth:`Scratch.save`, but the result stays readable for the rest of the session."""
    return Scratch(df.sparkSession, label).save(df)
