"""Inject failures into streaming jobs between the batch write and the checkpoint commit."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from changelake.streaming.jobs import StreamJob, run_available_now


def crash_after_write(job: StreamJob) -> None:
    """Run ``job`` until it writes a micro-batch, then fail it before Spark commits the batch."""
    original_write = job.write

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise RuntimeError("deliberate crash")

    with mock.patch.object(job, "write", write_then_fail), pytest.raises(
        StreamingQueryException, match="deliberate"
    ):
        run_available_now(job)
