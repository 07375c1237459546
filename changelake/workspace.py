"""Shared storage for intermediate results, and for jobs that are run without a lake location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def new_workspace(spark: SparkSession, job_name: str) -> str:
    """The path of a fresh folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if not _get_shared_root(spark):
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changelake-"))
    return f"{_get_shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"


def is_workspace(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is under the root directory used by :func:`new_workspace`."""
    root = _get_shared_root(spark)
    return bool(root) and path.startswith(f"{root}/")


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the new directory ``path`` and read them back to truncate their lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str | None:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir and f"{checkpoint_dir.rstrip('/')}/changelake"
