"""Spark session setup, default configuration and concurrent job submission."""

from __future__ import annotations

import contextvars
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Static settings that only take effect when a session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, which a fused 40-column projection would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cleaning is CPU-bound, so even small input batches should be split across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Join keys are skewed: one card, customer or merchant can account for a third of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streaming state has one row per card or record, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_unset_defaults(spark: SparkSession) -> dict[str, object]:
    # Streaming queries cannot coalesce shuffle partitions, so the default of 200 would put 200 state stores on one machine.
    local_defaults = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    return {
        key: value
        for key, value in (SQL_DEFAULTS | local_defaults).items()
        if spark.conf.get(key, None) is None
    }


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding settings already configured on the session.

    Only ``get_session`` does this automatically. Jobs produce the same results in any other session.
    """
    for key, value in _get_unset_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def borrowed_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the default settings. Streaming queries started inside the block retain them."""
    applied_defaults = _get_unset_defaults(spark)
    apply_defaults(spark)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def get_session(app_name: str = "cardmart") -> SparkSession:
    """Return the active session, or create one using the ``spark-submit`` configuration."""
    return apply_defaults(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, install the package on the executors or submit it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parent.parent)
    if is_local(spark) and import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs use cores left idle by large ones.

    Returns results in input order. If any job fails, the first failure is raised after all jobs finish.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
