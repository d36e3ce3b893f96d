"""Near-duplicate embeddings by lattice hashing.

In each of several tables a vector is projected to random directions and every
eight of them are decoded to the nearest point of the E8 lattice; these points
are the vector's cell.  A vector is compared with those in its own and in
neighbouring cells, and links are confirmed by the exact cosine.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.components import connected_components
from pharmacdm.llm.store import stored

#: Least cosine of linked vectors.
COSINE = 0.98
#: Tables, and lattice points in a cell of each.
TABLES, POINTS = 8, 2
#: Size of the projected unit sphere against the lattice: larger values give smaller cells.
SCALE = 0.8


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def e8_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of 8 numbers the nearest point of the E8 lattice and the nearest of the lattice's other half.

    E8 is all points with whole coordinates of even sum, and the same shifted by
    one half.  The point from the other half names a neighbouring cell.
    """
    whole, half = _even(points), _even(points - 0.5) + 0.5
    nearer = (((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1))[:, None]
    return np.where(nearer, whole, half), np.where(nearer, half, whole)


def _cells(dimensions: int) -> Callable:
    random = np.random.default_rng(8)
    directions = random.normal(0, SCALE, (dimensions, TABLES * POINTS * 8))
    factors = random.integers(1, 2**62, (POINTS, 8), dtype=np.int64) * 2 + 1

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("embedding")
            offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
            vectors = np.zeros((len(column), dimensions))
            vectors[np.repeat(np.arange(len(column)), np.diff(offsets)), np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))] = column.flatten().to_numpy()
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            nearest, other = e8_points((vectors @ directions).reshape(-1, 8))
            own, beside = (((2 * p).astype(np.int64).reshape(-1, TABLES, POINTS, 8) * factors).sum(3) for p in (nearest, other))
            home = own.sum(2) + np.arange(TABLES)
            around = [home] + [home - own[:, :, i] + beside[:, :, i] for i in range(POINTS)]
            kinds = [pa.array(list(x.reshape(len(column), -1)), pa.list_(pa.int64())) for x in (home, np.concatenate(around, 1))]
            unit = pa.array(list(vectors), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("class"), unit, *kinds], names=["key", "class", "unit", "home", "around"])

    return cells


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array(np.einsum("ij,ij->i", x, y) >= COSINE))


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """Near duplicates among ``embeddings`` (vec_id, embedding, label) of equal label.

    Returns one row per row: vec_id; n_links, the other rows it links with
    directly; component_id, the smallest vec_id reachable by links; kept, whether
    that is its own.  Rows with a null label, and vectors that are null, zero or
    hold null or non-finite numbers, link with nothing, nor do vectors of
    different lengths.  Equal vectors are one node that counts as often as it
    occurs.  A pair at the least cosine is missed with a small chance only, as it
    needs to be parted in every table.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", value.cast("array<double>").alias("embedding"))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("label", "embedding")))
    nodes = rows.filter("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"), F.first(F.xxhash64("label", F.size("embedding"))).alias("class")
    )
    nodes = stored(nodes, "vectors")
    dimensions = nodes.agg(F.max(F.size("embedding"))).first()[0] or 1
    cells = stored(
        nodes.select("key", "class", "embedding").mapInArrow(_cells(dimensions), "key bigint, class bigint, unit array<double>, home array<bigint>, around array<bigint>"), "cells"
    )
    home = cells.select("class", F.col("key").alias("x"), F.explode("home").alias("cell"))
    around = cells.select("class", F.col("key").alias("y"), F.explode("around").alias("cell"))
    pairs = home.join(around, ["class", "cell"]).filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    links = (
        pairs.join(cells.select(F.col("key").alias("a"), F.col("unit").alias("x")), "a")
        .join(cells.select(F.col("key").alias("b"), F.col("unit").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(_confirm, "a bigint, b bigint")
    )
    links = stored(links, "links")
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = ends.join(nodes.select(F.col("key").alias("b"), "copies"), "b").groupBy(F.col("a").alias("key")).agg(F.sum("copies").alias("others"))
    groups = nodes.select("key", "copies", "vec_id").join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
    groups = groups.withColumn("component", F.coalesce("component", "key"))
    names = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = groups.join(names, "component").join(partners, "key", "left").select("key", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates in the ``embeddings`` table."""
    return link_embeddings(spark.read.parquet(os.path.join(source_dir, "embeddings.parquet")))
