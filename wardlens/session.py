"""Create and configure a Spark session, and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Remove a job's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Bypass the network stack when sending large Arrow batches to Python workers.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every column slows down plans that are 41 columns wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many small stages, whose compiled code the default 100-entry cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Patient files are a few KB each; the default 4 MB open cost would limit a task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
}

# Maps (session, config key) to the original value, followed by each active override.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("wardlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block.

    Overrides from concurrent jobs may overlap. The most recent active one takes precedence, and
    the original value is restored when the last block exits.
    """
    token = object()
    with _SETTINGS_LOCK:
        values = _ACTIVE_OVERRIDES.setdefault(
            (spark, name), {None: spark.conf.get(name, None)}
        )
        values[token] = str(value)
        spark.conf.set(name, values[token])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            del values[token]
            if len(values) == 1:
                del _ACTIVE_OVERRIDES[spark, name]
            *_, latest = values.values()
            if latest is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable shuffle file cleanup after each action, without waiting for GC."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions in a thread pool so that small stages can overlap with large ones.

    Results are returned in input order. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
