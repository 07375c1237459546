"""Create and configure the Spark session."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from changelake import files

# The jobs plan the same wide expressions for every batch and table. These settings cache the
# generated code for reuse and disable call-site capture for column expressions.
FAST_PLANNING_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STORED_BYTES_PER_TASK = 128 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(name: str, hive_catalog: bool = False) -> SparkSession:
    """Build a session for the CLI. Cluster size and packages come from ``spark-submit``."""
    builder = SparkSession.builder.appName(f"changelake {name}").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            **FAST_PLANNING_SETTINGS,
            **object_store_settings(os.environ),
        }
    )
    return (builder.enableHiveSupport() if hive_catalog else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Set the initial shuffle partition count from the data size at ``path``, unless already configured.

    Adaptive query execution coalesces the partitions for smaller tables.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    is_configured = any(
        spark.conf.get(key, None)
        for key in (initial_partitions_key, "spark.sql.shuffle.partitions")
    )
    if is_configured or not files.exists(spark, path):
        return
    num_partitions = max(
        files.size_of(spark, path) // _STORED_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    spark.conf.set(
        initial_partitions_key, str(min(num_partitions, _MAX_SHUFFLE_PARTITIONS))
    )


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build the settings for ``s3a://`` paths from the standard AWS environment variables."""
    env_vars = {
        "access.key": "AWS_ACCESS_KEY_ID",
        "secret.key": "AWS_SECRET_ACCESS_KEY",
        "session.token": "AWS_SESSION_TOKEN",
        "endpoint": "AWS_ENDPOINT_URL",
    }
    settings = {
        key: environment[name]
        for key, name in env_vars.items()
        if environment.get(name)
    }
    if "endpoint" in settings:
        settings["path.style.access"] = "true"
        settings["connection.ssl.enabled"] = str(
            not settings["endpoint"].startswith("http://")
        ).lower()
    return {f"spark.hadoop.fs.s3a.{key}": value for key, value in settings.items()}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_settings[key])


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on independent items concurrently, so small Spark jobs don't leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
