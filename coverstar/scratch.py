"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from coverstar.errors import CoverstarError
from coverstar.paths import ScratchDirectory, SharedPath

_scope: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_root(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise CoverstarError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="coverstar-"))
        root = context.getCheckpointDir()
    return SharedPath(spark, root)


def output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> SharedPath:
    """Return a job's output path: `output_dir` if given, otherwise a new directory under the scratch root."""
    return (
        SharedPath(spark, output_dir)
        if output_dir
        else ScratchDirectory(scratch_root(spark), label)
    )


def scratch_folder(spark: SparkSession) -> ScratchDirectory:
    """Return a new directory that is deleted when the enclosing `scratch_scope` exits, or kept if there is none."""
    folder = ScratchDirectory(scratch_root(spark), "scratch")
    folders = _scope.get()
    if folders is not None:
        folders.append(folder)
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    Outside a `scratch_scope`, the table is kept until the application exits.
    """
    folder = scratch_folder(rows.sparkSession)
    rows.write.parquet(str(folder), compression=compression)
    if _scope.get() is None:
        folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this block or decorated function on exit.

    Use it around work that ends in a write; DataFrames used after the block must not depend on them.
    """
    folders: list[ScratchDirectory] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
