"""Where jobs keep intermediate files: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_owned: ContextVar[list[str] | None] = ContextVar("owned-stages", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, and Spark registers
    it as the checkpoint folder at start-up.  When it is unset, a local session gets a fresh
    folder, registered so that ``checkpoint()`` and the stage files of later calls land in one
    place.  A cluster gets an error, because its executors don't share the driver's disk.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="sentimap-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder, for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage of an intermediate that later steps read several times (training
    rows, candidate vocabularies): they read the stored table instead of recomputing it, and
    a lost executor costs a re-read, not a recomputation.  One write job runs, where an RDD
    checkpoint would compute the plan once for the action and once more for the files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    owned = _owned.get()
    if owned is not None:
        owned.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def own_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` stores in this block once the block ends.

    For jobs that have stored or collected their result by then.  Only these tables go: their paths
    were made here, and no caller has seen them.
    """
    paths: list[str] = []
    before = _owned.set(paths)
    try:
        yield
    finally:
        _owned.reset(before)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def observing_session(spark: SparkSession) -> SparkSession:
    """A session of its own for jobs that count rows with an ``Observation``.

    A session that has observed anything can't be serialized any more (Spark 4.1), and freshly fitted
    classifiers carry theirs along to the tasks: they would all fail to score after it.
    """
    return spark.newSession()
