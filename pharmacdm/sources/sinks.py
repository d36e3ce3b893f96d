"""Writing and reading back stored layers (standard, staged) as Parquet directories."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

R = TypeVar("R")


def layer_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_layer(df: DataFrame, root: str, name: str) -> str:
    """Replace table ``name`` of the layer stored under ``root``; returns its path.

    Writing is a lineage cut: later steps read the stored table, so a lost
    executor never forces a recomputation of the steps before it.
    """
    path = layer_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` of a stored layer, with its declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(layer_path(root, name))


def run_concurrently(tasks: dict[str, Callable[[], R]]) -> dict[str, R]:
    """Run independent Spark actions from parallel threads and return their results by name.

    Spark schedules jobs submitted from several threads side by side, so
    small independent writes share the cluster instead of queueing.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def write_layers(
    spark: SparkSession,
    tables: dict[str, DataFrame | Callable[[], DataFrame]],
    root: str,
    schemas: dict[str, T.StructType] | None = None,
) -> dict[str, DataFrame]:
    """Write several tables of a layer concurrently and read each one back.

    A table may be given as a function that builds it, so that building
    (which may run jobs of its own) also happens in parallel.
    """

    def task(name: str, df: DataFrame | Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            write_layer(df() if callable(df) else df, root, name)
            return read_layer(spark, root, name, (schemas or {}).get(name))

        return run

    return run_concurrently({name: task(name, df) for name, df in tables.items()})
