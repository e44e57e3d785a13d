"""Helpers for Spark session setup, caching and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only: every job produces the same results in an externally created session.
_TUNING_CONFIG = {
    # Cleaning costs far more per byte than opening a file, so small files are split too.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Recording the Python call site of each column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Load and matching jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "wardlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the SQL config of ``spark`` and ``settings`` as permanent overrides."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit.

    Lineage is preserved, so cached partitions are recomputed if an executor is lost.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in submission order. If an action fails, its exception is raised after all
    actions have finished.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
