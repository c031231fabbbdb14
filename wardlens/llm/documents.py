"""Shared helpers for reading documents and materializing intermediate DataFrames.

All operators treat null text as an empty string. Operators that compare documents also need unique
ids, which ``deduplicate_by_id`` guarantees.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.arrays import SLICE_BYTES, split_batches
from wardlens.operators.scaling import fits_broadcast
from wardlens.session import shuffle_cleanup, temporary_setting
from wardlens.sources.storage import materialize, scratch_folder

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

Columns = dict[str, object]

# Keep batches small: transferring one to a Python worker creates several off-heap copies.
_BATCH_BYTES = 4 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(WORD_CHARACTER)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id are dropped. Among duplicates, the row with the greatest text is kept. If
    there are no duplicates, this costs a single scan of the id column. If the duplicate ids are
    small enough to broadcast, only their rows are shuffled. The selected rows are materialized so
    that the selection runs only once.
    """
    rows = docs.where(col("doc_id").isNotNull())
    duplicate_ids = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return rows
    rows, duplicate_ids = rows.select("doc_id", struct("*").alias("row")), store(
        duplicate_ids
    )
    if not fits_broadcast(duplicate_ids):
        return _greatest_per_id(rows).select("row.*")
    unique, duplicates = (
        rows.join(broadcast(duplicate_ids), "doc_id", how) for how in ("anti", "semi")
    )
    return unique.union(_greatest_per_id(duplicates)).select("row.*")


def _greatest_per_id(rows: DataFrame) -> DataFrame:
    max_row = max_by("row", struct("row.text", to_json("row")))
    return store(rows.groupBy("doc_id").agg(max_row.alias("row")))


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )


def store(table: DataFrame) -> DataFrame:
    """Materialize ``table`` to shared storage and clean up its upstream shuffle files."""
    with shuffle_cleanup(table.sparkSession), _limit_arrow_batch_size(
        table.sparkSession
    ):
        return materialize(table)


@contextmanager
def stored_briefly(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large temporary table like ``store``, and delete it when the context exits."""
    spark = table.sparkSession
    with scratch_folder(spark) as temp_dir:
        with shuffle_cleanup(spark), _limit_arrow_batch_size(spark):
            table.write.parquet(f"{temp_dir}/rows", compression="zstd")
        yield spark.read.schema(table.schema).parquet(f"{temp_dir}/rows")


class _PickleByValue:
    """Unpickles as ``content``. Unlike a plain broadcast, it serializes the class definition too."""

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to executors that may not have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of NumPy or Arrow columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        # Workers are reused, and Arrow's pool would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows containing about ``slice_bytes`` of ``text``."""
    return map_batches(
        rows,
        lambda batches: map(func, split_batches(batches, "text", slice_bytes)),
        schema,
    )
