"""Read the twelve FAERS input tables with declared schemas.

Tables are found as ``<source>/<name>.parquet`` (a file or a directory of
files), ``<source>/<name>.csv`` or ``<source>/<name>`` and read with the
declared schema; columns present in the files but not in the schema are
carried through unchanged.  A value that cannot be read under the schema fails
the job instead of being dropped.

Which duplicate report survives depends on load order.  ``demo`` and ``drug``
carry it as ``_ingest_seq``; when a source lacks it, it is derived from the
file path and the row position inside the file, so later files and later
rows get larger numbers whatever the partitioning.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmacdm.schemas import INPUT_SCHEMAS, ORDERED_TABLES

# Bits of a derived load order kept for the row position inside one file.
_ROW_BITS = 40


def _locate(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    """Path and format of one table below ``source``, on any file system that Spark can read."""
    for suffix, fmt in ((".parquet", "parquet"), (".csv", "csv"), ("", "parquet")):
        candidate = f"{source.rstrip('/')}/{name}{suffix}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(candidate)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return candidate, fmt
    raise FileNotFoundError(f"no table {name!r} under {source}")


def source_state(spark: SparkSession, source: str) -> int:
    """A number that changes when the files of an input table are replaced, added or removed."""
    files = []
    for name in INPUT_SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_locate(spark, source, name)[0])
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(files)))


def _file_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType:
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).schema
    return spark.read.option("mergeSchema", True).parquet(path).schema


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One input table with its declared schema, extra file columns carried through."""
    declared = INPUT_SCHEMAS[name]
    path, fmt = _locate(spark, source, name)
    present = _file_schema(spark, path, fmt)
    present_names = {f.name for f in present.fields}
    extra = [f for f in present.fields if f.name not in declared.fieldNames()]
    if fmt == "csv":
        # CSV columns are positional: read the header's columns as text, then
        # cast each declared column by name; a value that does not cast fails the job.
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in present.fields])
        raw = spark.read.schema(text).option("header", True).option("mode", "FAILFAST").csv(path)
        df = raw.select(
            *[
                (F.col(f.name).cast(f.dataType) if f.name in present_names else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in declared.fields
                if f.name in present_names or f.name != "_ingest_seq"
            ],
            *[f.name for f in extra],
        )
    else:
        wanted = [f for f in declared.fields if f.name in present_names or f.name != "_ingest_seq"]
        df = spark.read.schema(T.StructType(wanted + extra)).parquet(path)
    if name in ORDERED_TABLES and "_ingest_seq" not in present_names:
        df = with_derived_load_order(df, fmt)
    return df.select(*declared.fieldNames(), *[f.name for f in extra])


def with_derived_load_order(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Add ``_ingest_seq`` from file path order and the row position in each file.

    Files are ranked by path (one row per file, broadcast) and the row position
    inside the file fills the low bits.  Parquet exposes that position as the
    row index.  CSV does not, so rows are numbered inside each file block in
    read order and shifted by the rows of the earlier blocks of the same file
    (one row per block, broadcast).
    """
    tagged = df.withColumn("_file", F.col("_metadata.file_path"))
    if fmt == "parquet":
        tagged = tagged.withColumn("_pos", F.col("_metadata.row_index"))
    else:
        tagged = tagged.withColumn("_block", F.col("_metadata.file_block_start")).withColumn(
            "_read", F.monotonically_increasing_id()
        )
        in_block = Window.partitionBy("_file", "_block").orderBy("_read")
        tagged = tagged.withColumn("_row", F.row_number().over(in_block) - 1)
        blocks = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        tagged = (
            tagged.join(F.broadcast(blocks.select("_file", "_block", "_start")), ["_file", "_block"])
            .withColumn("_pos", F.col("_start") + F.col("_row"))
            .drop("_block", "_read", "_row", "_start")
        )
    ranks = tagged.select("_file").distinct()
    ranks = ranks.withColumn("_file_rank", F.row_number().over(Window.orderBy("_file")) - 1)
    seq = F.col("_file_rank").cast("bigint") * F.lit(1 << _ROW_BITS) + F.col("_pos")
    return (
        tagged.join(F.broadcast(ranks), "_file")
        .withColumn("_ingest_seq", seq)
        .drop("_file", "_pos", "_file_rank")
    )


def read_inputs(spark: SparkSession, source: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """All (or the named) input tables of ``source`` as lazy DataFrames."""
    return {name: read_table(spark, source, name) for name in (names or list(INPUT_SCHEMAS))}


def input_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, repeated rows included.

    Every column takes part, so a value that cannot be read fails the count.
    """
    def rows(df: DataFrame) -> Column:
        nothing = F.max(F.pmod(F.xxhash64(*df.columns), F.lit(1)))
        return (F.count(F.lit(1)) + F.coalesce(nothing, F.lit(0))).cast("bigint")

    parts = [df.agg(rows(df).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
