"""Appending a converted batch to CDM tables that another tool made and filled.

The tables keep their layout: rows are appended under the columns that are there,
and no batch column is added.  What a load is about to write stands in a ledger
beside them before the first write, so a load that stopped part way goes on where
it ended and no row is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmacdm.options import DEFAULT, Options
from pharmacdm.plans.load import (
    BATCH_COL,
    TARGET_TABLES,
    WRITE_ORDER,
    ReloadedCaseError,
    prepare_load,
    reloaded_persons,
    validate,
)
from pharmacdm.plans.stage import build_layers
from pharmacdm.schemas import CDM_TABLES, ID_COLUMNS, INPUT_SCHEMAS
from pharmacdm.sources.sinks import run_concurrently

LEDGER = "conversion_ledger"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(BATCH_COL, T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("id_offset", T.LongType()),
    ]
)


@dataclass
class CatalogTables:
    """The tables of one catalog database."""

    spark: SparkSession
    database: str

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def append(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            df.write.insertInto(f"{self.database}.{name}")
        else:
            df.write.saveAsTable(f"{self.database}.{name}")


@dataclass
class FolderTables:
    """Parquet tables below one folder, each a folder of files."""

    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(name))
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(name))


def read_catalog_inputs(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The twelve input tables of a catalog database, with their declared types; other columns are left out."""
    tables = {}
    for name, schema in INPUT_SCHEMAS.items():
        table = spark.table(f"{database}.{name}")
        tables[name] = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return tables


def fit_columns(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` with just the columns of ``table``, in their order and types; columns it lacks are NULL."""
    have = {name.lower() for name in df.columns}
    return df.select(
        *[(F.col(f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema.fields]
    )


def _row_counts(store: CatalogTables | FolderTables) -> dict[str, int]:
    counts = None
    for name in TARGET_TABLES:
        if store.exists(name):
            part = store.read(name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
            counts = part if counts is None else counts.unionByName(part)
    return {} if counts is None else {r["t"]: r["n"] for r in counts.collect()}


def _largest_ids(store: CatalogTables | FolderTables, options: Options) -> dict[str, int]:
    """The id each table's new ids follow: its largest one, or its row count."""
    offsets = {}
    for name, id_col in ID_COLUMNS.items():
        if id_col:
            value = F.count(F.lit(1)) if options.offset_by_count else F.max(id_col)
            offsets[name] = int(store.read(name).agg(value).first()[0] or 0) if store.exists(name) else 0
    return offsets


def append_batch(
    store: CatalogTables | FolderTables,
    staged: dict[str, DataFrame],
    batch: str,
    options: Options = DEFAULT,
    stop_after: int | None = None,
) -> DataFrame:
    """Append the staged tables of one conversion to the CDM tables of ``store``.

    Ids follow the largest ones there.  Rows without a person go to the table
    ``rejects``.  Raises ``ReloadedCaseError`` before any write when the batch was
    loaded before or one of its persons is there.  After a stop, loading the
    same batch again writes just the tables that are missing; it fails if
    others changed the tables in between.  ``stop_after`` ends the load after so many tables.

    Returns the ledger of the batch: for each table rows_before, rows_added and id_offset.
    """
    spark = store.spark
    counts = _row_counts(store)
    ledger = store.read(LEDGER).filter(F.col(BATCH_COL) == batch).collect() if store.exists(LEDGER) else []
    planned = {r["table_name"]: r for r in ledger}
    waiting = {name for name, r in planned.items() if r["rows_added"] and counts.get(name, 0) == r["rows_before"]}
    changed = [name for name, r in planned.items() if name not in waiting and counts.get(name, 0) != r["rows_before"] + r["rows_added"]]
    if planned and not waiting:
        raise ReloadedCaseError(f"batch {batch!r} is loaded")
    if changed:
        raise ValueError(f"{', '.join(changed)}: changed since the load of batch {batch!r} stopped")
    if planned:
        offsets = {name: r["id_offset"] for name, r in planned.items()}
    else:
        existing = store.read("person") if store.exists("person") else None
        reloaded = reloaded_persons(staged["person"], existing)
        if reloaded is not None and not reloaded.isEmpty():
            raise ReloadedCaseError(f"batch {batch!r} holds persons already in the target")
        offsets = _largest_ids(store, options)
    existing_location = store.read("location") if options.reuse_locations and store.exists("location") else None
    rows = prepare_load(staged, offsets, options, existing_location)
    if not planned:
        added = validate(rows, offsets)
        waiting = {name for name in TARGET_TABLES if added[name]}
        entries = [(batch, name, counts.get(name, 0), added[name], offsets.get(name)) for name in TARGET_TABLES]
        plan = spark.createDataFrame(entries, LEDGER_SCHEMA)
        store.append(LEDGER, plan.coalesce(1))

    def task(name: str):
        return lambda: store.append(name, fit_columns(rows[name], store.read(name)) if store.exists(name) else rows[name])

    written = 0
    for wave in WRITE_ORDER:
        due = [name for name in wave if name in waiting]
        if stop_after is not None:
            due = due[: stop_after - written]
        run_concurrently({name: task(name) for name in due})
        written += len(due)
    return store.read(LEDGER).filter(F.col(BATCH_COL) == batch)


def appended_ranges(store: CatalogTables | FolderTables, ledger: DataFrame) -> DataFrame:
    """What a load appended to each CDM table.

    Returns table_name, rows_before, rows_after, first_new_id and last_new_id, which
    are NULL for tables without ids of their own and where nothing was appended.
    """
    found = None
    for r in ledger.filter(F.col("table_name").isin(CDM_TABLES)).collect():
        id_col = ID_COLUMNS[r["table_name"]]
        new_id = F.when(F.col(id_col) > r["id_offset"], F.col(id_col)) if id_col and r["rows_added"] else F.lit(None)
        part = store.read(r["table_name"]).agg(
            F.count(F.lit(1)).alias("rows_after"), F.min(new_id).cast("bigint").alias("first_new_id"), F.max(new_id).cast("bigint").alias("last_new_id")
        ).select(F.lit(r["table_name"]).alias("table_name"), F.lit(r["rows_before"]).cast("bigint").alias("rows_before"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def convert_catalog(
    spark: SparkSession, source_database: str, target_database: str, work: str, batch: str = "all", options: Options = DEFAULT
) -> DataFrame:
    """Convert the input tables of one catalog database and append them to the CDM tables of another.

    Returns the result of :func:`appended_ranges`.  The layers in between are stored below ``work``.
    """
    _, staged = build_layers(spark, read_catalog_inputs(spark, source_database), f"{work}/{batch}", options)
    store = CatalogTables(spark, target_database)
    return appended_ranges(store, append_batch(store, staged, batch, options))
