"""Compress vectors to one byte for each of a few parts by codebooks fitted to all vectors."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.store import stored

#: Equal parts of a vector, entries of a part's codebook, and rounds of fitting.
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Whole steps that a component of 1 is worth.
SCALE = 4096


def nearest_entries(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` for each row of ``vectors``, and its squared distance.

    Equal distances go to the lower index.  Entries are sorted by the sum of their
    components.  From where a vector's own sum would stand, the search goes outward,
    always to the entry whose sum is next.  The squared gap of the sums over the
    number of components is never more than the squared distance, so a vector is done
    when that exceeds the best distance found.
    """
    rank = np.argsort(book.sum(axis=1), kind="stable")
    far = np.int64(2**31)
    own, width = vectors.sum(axis=1), vectors.shape[1]
    sums = np.concatenate(([-far], book.sum(axis=1)[rank], [far]))
    above = np.searchsorted(sums[1:-1], own) + 1
    below = above - 1
    best, index = np.full(len(vectors), -1), np.zeros(len(vectors), np.int64)
    rows = np.arange(len(vectors))
    for _ in range(len(book)):
        up, down = sums[above[rows]] - own[rows], own[rows] - sums[below[rows]]
        going = (best[rows] < 0) | (np.minimum(up, down) ** 2 <= best[rows] * width)
        rows, rising = rows[going], (up <= down)[going]
        if not len(rows):
            break
        place = np.where(rising, above[rows], below[rows])
        above[rows] += rising
        below[rows] -= ~rising
        entry = rank[place - 1]
        distance = ((vectors[rows] - book[entry]) ** 2).sum(axis=1)
        better = (best[rows] < 0) | (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], entry[better]
    return index, best


def _parts(vectors: pa.Array, books: np.ndarray) -> np.ndarray:
    """The batch's vectors as rows, parts and places within a part."""
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), len(books), books.shape[2])


def _totals(books: np.ndarray) -> Callable:
    """Sums up the parts that are nearest to each entry, over all batches of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            vectors = _parts(batch.column("steps"), books)
            for part, book in enumerate(books):
                index, _ = nearest_entries(vectors[:, part], book)
                for entry in np.unique(index):
                    chosen = vectors[index == entry, part]
                    totals[part, entry] += chosen.sum(axis=0)
                    counts[part, entry] += len(chosen)
        part, entry, place = np.indices(books.shape).reshape(3, -1)
        columns = [part, entry, place, totals.ravel(), counts[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "total", "n"])

    return run


def _codes(books: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _parts(batch.column("steps"), books)
            found = [nearest_entries(vectors[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield batch.drop_columns(["steps"]).append_column("code", pa.array([c.tobytes().hex() for c in codes], pa.string())).append_column("error", pa.array(error))

    return run


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and steps: the components times SCALE, rounded down.

    Vectors that are null or empty, or hold null, infinite or NaN components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    return embeddings.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(finite).select("vec_id", "label", steps.alias("steps"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for each part of ``vectors`` (vec_id, steps), as parts, entries and components.

    They start as the vectors with the smallest vec_id.  In each round every entry
    becomes the mean, rounded down, of the parts nearest to it.  Only these sums
    reach the driver: one number for each component of each entry.
    """
    first = vectors.select("vec_id", "steps").orderBy("vec_id", "steps").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0].steps) % parts:
        raise ValueError(f"vectors of {len(first[0].steps)} components cannot be cut into {parts} equal parts")
    books = np.array([row.steps for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        totals = vectors.select("steps").mapInArrow(_totals(books), "part bigint, entry bigint, place bigint, total bigint, n bigint")
        for row in totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
            books[row.part, row.entry, row.place] = row.total // row.n
    return books


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """A code for each vector of ``embeddings`` (vec_id, embedding, label), and the codebooks.

    Returns vec_id, label, code (for each part the number of its nearest entry, as two
    hex digits) and error, the squared distance between vector and entries in steps.
    For vectors left out see :func:`whole_steps`; all others must have equally many
    components, a multiple of ``parts``, below 30,000 in size.  Repeated rows are coded each and
    weigh each; ties between entries go to the lower number.  An empty table gives no
    rows and empty codebooks.
    """
    vectors = stored(whole_steps(embeddings), "vectors")
    books = fit_codebooks(vectors, parts, entries, rounds)
    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(_codes(books), f"vec_id bigint, label {label}, code string, error bigint"), books


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes and errors of all ``embeddings``, with the error of each label and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(os.path.join(source_dir, "embeddings.parquet")))
    coded = stored(coded, "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
