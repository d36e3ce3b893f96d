"""Intermediate results kept as Parquet on the storage that driver and executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from pharmacdm.session import new_workspace

# Folders written since the innermost ``outcome`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later jobs start from the files, so a lost executor costs no earlier work.
    The folder is new for each call; whoever owns the checkpoint folder decides
    how long it is kept.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    written = _written.get()
    if written is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def outcome(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what ``build`` returns, then remove all that was stored on the way to it.

    So a job of several steps holds the intermediate results of one step at a time.
    Nothing but the result of ``build`` may still need them.
    """
    before = _written.set([])
    try:
        result = stored(build(), label)
        *steps, path = _written.get()
    finally:
        _written.reset(before)
    if _written.get() is not None:
        _written.get().append(path)
    context = result.sparkSession.sparkContext
    for step in steps:
        folder = context._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result
