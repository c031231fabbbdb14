"""Shared storage utilities for job output and for checkpoints that truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="wardlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` fully qualified, defaulting to a unique path in shared storage."""
    return qualify_path(
        spark, path or f"{shared_folder(spark)}/wardlens-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it when the context exits."""
    folder = output_folder(spark)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet.

    Compared with :func:`materialize`, this uses less storage and supports column pruning. The data
    is written to a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = output_folder(spark)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file or a directory with a ``_SUCCESS`` marker."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` ready for writing, renaming any output left by an interrupted write."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        file_system.rename(
            hadoop_path, hadoop_path.suffix(f".unfinished-{uuid.uuid4().hex}")
        )
    return path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
