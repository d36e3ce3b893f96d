"""Relational building blocks shared by the conversion steps.

All of them are plain DataFrame plans.  None collects data to the driver
except the per-partition row counts of ``assign_dense_ids``, whose size is the
number of partitions, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmacdm.session import checkpoint_root

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_survivors(df: DataFrame, cases: DataFrame, key: str = "primaryid") -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``cases``; repeats in ``cases`` never multiply rows."""
    return df.join(cases.select(key), key, "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "_ingest_seq") -> DataFrame:
    """One row per key: the one with the largest ``order_col`` (the one loaded last).

    Planned as a window group limit, which also trims every key to one row per
    map task before the shuffle, so a key holding a large share of the rows
    moves only one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per key: the smallest by ``order``, each column ascending with NULLs last."""
    w = Window.partitionBy(*keys).orderBy(*[_col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[ColumnOrName] | None = None,
    matched_col: str | None = None,
) -> DataFrame:
    """Add ``values`` of the matching ``right`` row to every ``left`` row.

    The right side is first reduced to one row per key, the smallest tuple of
    ``order`` (default ``values``) with NULLs last, so the left row count never
    changes.  Unmatched rows get NULL; ``matched_col`` flags matched rows.
    """
    chosen = first_per_key(right.select(*keys, *values), keys, order or list(values))
    if matched_col:
        chosen = chosen.withColumn(matched_col, F.lit(True))
    return left.join(chosen, list(keys), "left")


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    id_col: str,
    start: int = 1,
) -> DataFrame:
    """Number rows ``start``, ``start`` + 1, ... without gaps, in ascending ``order``, NULLs last.

    A global sort range-partitions the rows, so partition i holds only rows
    that sort before those of partition i + 1; a key holding many rows is split
    across partitions by the later sort columns.  A position inside the
    partition is attached, the result is checkpointed to the shared checkpoint
    folder (so that every later read sees the same positions, even after a lost
    executor), and the rows of earlier partitions are added from a table of one
    row per partition.  No single task ever sees more than one partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = df.orderBy(*[_col(c).asc_nulls_last() for c in order])
    positioned = sorted_rows.withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), 33)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_offset")
    within = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    return (
        positioned.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + within + F.lit(start)).cast("bigint"))
        .drop("_pos", "_part", "_offset")
    )


def both_directions(
    pairs: DataFrame, forward: Sequence[Column], backward: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Two rows per pair, one per direction, in a single pass (no second join)."""
    names = ["domain_concept_id_1", "fact_id_1", "domain_concept_id_2", "fact_id_2", "relationship_concept_id"]
    fwd = F.struct(*[c.alias(n) for c, n in zip(forward, names)])
    bwd = F.struct(*[c.alias(n) for c, n in zip(backward, names)])
    return pairs.select(*by, F.inline(F.array(fwd, bwd))).select(*names, *by)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt: str,
    right_salt: str,
    part_rows: int = 4096,
) -> DataFrame:
    """Inner equi-join on ``keys`` for keys with very many rows on either side or both.

    Each key's rows are dealt into parts of about ``part_rows``, by a hash of
    ``left_salt`` on the left and of ``right_salt`` on the right, and every left
    part meets every right part.  So a key's pairs are spread over as many tasks
    as its two sizes call for, and a key that fits one part joins as usual.  The
    output is exactly that of the plain join.  Only keys of several parts are
    broadcast, at most one for every ``part_rows`` rows, so a task sorts each side once.
    """
    keys = list(keys)

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias(name))

    split = F.broadcast(parts(left, "_lefts").join(parts(right, "_rights"), keys).filter("_lefts > 1 or _rights > 1"))

    def dealt(side: DataFrame, salt: str, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        count, others = (F.coalesce(F.col(c), F.lit(1)) for c in (own_parts, other_parts))
        return (
            side.join(split, keys, "left")
            .withColumn(own, F.pmod(F.xxhash64(salt), count))
            .withColumn(other, F.explode(F.sequence(F.lit(0), others - 1)))
            .drop("_lefts", "_rights")
        )

    lefts = dealt(left, left_salt, "_left", "_lefts", "_right", "_rights")
    rights = dealt(right, right_salt, "_right", "_rights", "_left", "_lefts").withColumn("_left", F.col("_left").cast("bigint"))
    return lefts.withColumn("_right", F.col("_right").cast("bigint")).join(rights, [*keys, "_left", "_right"]).drop("_left", "_right")
