"""Intermediate results, stored in the cluster's shared checkpoint directory.

Nothing is stored on executor-local disks, so results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelane.files import Folder
from farelane.session import defaults, is_local

_temporary_dfs: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary", default=None
)


def checkpoint_root(spark: SparkSession) -> Folder:
    """This application's folder under `spark.checkpoint.dir`.

    A local session that names no folder gets a temporary one. A cluster has to name its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="farelane-"))
    return Folder(spark, sc.getCheckpointDir())


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder for one run's output."""
    return checkpoint_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so it can be reused without recomputation."""
    checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (tracked_dfs := _temporary_dfs.get()) is not None:
        tracked_dfs.append(checkpointed_df)
    return checkpointed_df


def materialize_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write in the block as soon as that write completes."""
    return defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete the block's checkpoints on exit so they do not accumulate in a streaming job."""
    tracked_dfs: list[DataFrame] = []
    token = _temporary_dfs.set(tracked_dfs)
    try:
        yield
    finally:
        _temporary_dfs.reset(token)
        for checkpointed_df in tracked_dfs:
            path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            Folder(checkpointed_df.sparkSession, path).remove()
