"""Write a DataFrame of raw patient files to a directory tree, and read the files back.

Characters that are invalid in a path, or that would hide a file from Spark, are percent-encoded on
write and decoded on read. Encoded names that are too long for the file system are split across
subdirectories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    replace,
    size,
    split,
    substr,
    try_url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from wardlens.sources import storage
from wardlens.sources.patient_files import (
    FILE_EXTENSION,
    HOSPITAL_FOLDERS,
    LINE_SCHEMA,
    parse_files,
)
from wardlens.sources.versions import VersionedTable

_SCANS_PER_TASK = 128
_MAX_SEGMENT_LENGTH = 200

# Never occurs in an encoded name, and does not create path segments that Spark treats as hidden.
_CONTINUATION_MARKER = "%-/-"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _encode_file_name(name: str) -> str:
    encoded = quote(name, safe=" ")
    is_hidden = encoded.startswith((".", "_"))
    encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}" if is_hidden else encoded or "%"
    segment_ends = reversed(range(len(encoded), 0, -_MAX_SEGMENT_LENGTH))
    return _CONTINUATION_MARKER.join(
        encoded[max(end - _MAX_SEGMENT_LENGTH, 0) : end] for end in segment_ends
    )


def _open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"
    )


def write_patient_files(files_df: DataFrame, root: str) -> int:
    """Write each row of ``files_df`` to ``root/folder/file_name`` and return the file count.

    Writes run on the executors. Each file is written to a temporary path and renamed once
    complete, and task retries are idempotent.
    """
    root = storage.qualify_path(files_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _open_file_system(root)
        created_dirs = set()
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        for batch in batches:
            for row in batch.to_pylist():
                segments = [*row["folder"].split("/"), row["file_name"]]
                path = "/".join([base_path, *map(_encode_file_name, segments)])
                parent_dir = path.rpartition("/")[0]
                if parent_dir not in created_dirs:
                    file_system.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(row["content"])
                file_system.move(temp_path, path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    contents_df = files_df.select(
        "folder", "file_name", col("file_text").cast("binary").alias("content")
    )
    counts_df = contents_df.mapInArrow(write_files, "n_files bigint")
    return counts_df.agg(F.sum("n_files")).first()[0] or 0


def read_patient_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Read the files directly inside the hospital folders under the qualified path ``root``.

    Pass ``spark.read`` for a batch read, or ``spark.readStream`` to also pick up new files.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(pathGlobFilter=f"*{FILE_EXTENSION[1:]}", recursiveFileLookup=True)
        .load(f"{root}/{{{','.join(HOSPITAL_FOLDERS)}}}")
    )
    segments = split(
        replace(substr("path", lit(len(root) + 2)), lit(_CONTINUATION_MARKER)), "/"
    )
    return files_df.filter(size(segments) == 2).select(
        get(segments, 0).alias("folder"),
        coalesce(
            try_url_decode(replace(get(segments, 1), lit("+"), lit("%2B"))),
            get(segments, 1),
        ).alias("file_name"),
        col("content").cast("string").alias("file_text"),
    )


def load_or_build(
    spark: SparkSession, root: str, table_dir: str, headers: Mapping[str, str]
) -> DataFrame:
    """Load the parsed lines table at ``table_dir``, or build it from the files under ``root``.

    A committed table is reused without reading the source files. Valid and invalid lines are two
    partitions of a single write, so an interrupted job commits neither.
    """
    table = get_parsed_lines_table(spark, table_dir)
    if table.latest() is not None:
        return table.current()
    missing = [
        name for name in HOSPITAL_FOLDERS if not storage.exists(spark, f"{root}/{name}")
    ]
    if missing:
        raise FileNotFoundError(
            f"There is no saved table at {table_dir}, and it cannot be built because "
            f"{root} lacks {' and '.join(missing)}."
        )
    files_df = read_patient_files(spark.read, storage.qualify_path(spark, root))
    return table.publish(
        parse_files(_coalesce_small_files(files_df), headers), "verdict"
    )


def get_parsed_lines_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Return the versioned table that :func:`load_or_build` stores at ``table_dir``."""
    return VersionedTable(spark, table_dir, LINE_SCHEMA)


def _coalesce_small_files(files_df: DataFrame) -> DataFrame:
    """Coalesce or rebalance partitions to avoid writing many small part files.

    Spark packs only a few dozen tiny input files into each partition.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    is_small = files_df.rdd.getNumPartitions() <= _SCANS_PER_TASK * parallelism
    return files_df.coalesce(parallelism) if is_small else files_df.hint("rebalance")
