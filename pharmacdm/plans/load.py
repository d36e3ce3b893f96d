"""Loading staged tables into a CDM target that may already hold earlier batches.

A target is a folder with one Parquet table per CDM table, each partitioned
by ``load_batch``.  A batch is written into its own partition with dynamic
partition overwrite, and every offset is computed from the other partitions
only, so rerunning a batch (after a stop part way through) replaces exactly
what the earlier attempt wrote and gives the same ids.

Order of a load:

1. freeze the id offsets of every table from the target, before any write;
2. stop if a person of the batch is already in the target;
3. set aside rows without a person and the edges that touch them (rejects);
4. fill required columns, shift ids and edge endpoints, validate, write.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pharmacdm.functions import vocab
from pharmacdm.operators.relational import assign_dense_ids
from pharmacdm.options import DEFAULT, Options
from pharmacdm.schemas import CDM_SCHEMAS, CDM_TABLES, ID_COLUMNS, REJECTS_SCHEMA
from pharmacdm.sources.sinks import run_concurrently

BATCH_COL = "load_batch"
# Stand-in for a missing required date.
NULL_DATE = "0001-01-01"

# Required columns and the value that replaces NULL at load time.
REQUIRED_DEFAULTS: dict[str, dict[str, object]] = {
    "location": {},
    "person": {"gender_concept_id": 0, "year_of_birth": 0, "race_concept_id": 0, "ethnicity_concept_id": 0},
    "condition_occurrence": {"condition_start_date": NULL_DATE, "condition_concept_id": 0},
    "death": {"death_date": NULL_DATE},
    "drug_exposure": {"drug_concept_id": 0, "drug_exposure_start_date": NULL_DATE, "drug_exposure_end_date": NULL_DATE},
    "observation": {"observation_date": NULL_DATE, "observation_concept_id": 0},
    "fact_relationship": {},
    "measurement": {"measurement_date": NULL_DATE},
}

# Tables whose rows belong to a person; rows without one are rejected.
CLINICAL_TABLES = ["condition_occurrence", "death", "drug_exposure", "observation", "measurement"]

# Fact relationship domain of each id-bearing table.
DOMAIN_OF = {
    "drug_exposure": vocab.DOMAIN_DRUG,
    "observation": vocab.DOMAIN_OBSERVATION,
    "condition_occurrence": vocab.DOMAIN_CONDITION,
}

TARGET_TABLES = [*CDM_TABLES, "rejects"]
# Tables of one group are written together, the groups one after another, so that a
# stopped load never leaves persons without locations or edges without facts.
WRITE_ORDER = [
    ["location"],
    ["person", "condition_occurrence", "death", "drug_exposure", "observation", "measurement"],
    ["fact_relationship", "rejects"],
]
JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("load_batch", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


class ReloadedCaseError(RuntimeError):
    """A person of the batch is already in the target; nothing was written."""


class ConversionStopped(RuntimeError):
    """The load was stopped on purpose after some tables (used to exercise resuming)."""


def fill_required(df: DataFrame, table: str) -> DataFrame:
    """Replace NULL in the required columns of ``table`` by the load defaults."""
    defaults = REQUIRED_DEFAULTS[table]
    return df.select(
        *[
            (F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c))
            for c in df.columns
        ]
    )


def offset_ids(df: DataFrame, id_col: str, offset: int) -> DataFrame:
    """Shift ``id_col`` by a frozen offset (a literal, so no join and no recount)."""
    return df.withColumn(id_col, (F.col(id_col) + F.lit(offset)).cast("bigint"))


@dataclass
class CdmTarget:
    """A CDM target folder: one batch-partitioned Parquet table per CDM table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _schema(self, name: str) -> T.StructType:
        base = CDM_SCHEMAS.get(name) or (REJECTS_SCHEMA if name == "rejects" else JOURNAL_SCHEMA)
        if name == "_journal":
            return base
        return T.StructType(base.fields + [T.StructField(BATCH_COL, T.StringType())])

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been written to this target (a file-system check, no job)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    def filled_elsewhere(self, name: str) -> bool:
        """Whether another tool wrote rows of table ``name``: files that lie in no batch folder."""
        if not self.exists(name):
            return False
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        return any(f.isFile() and f.getPath().getName()[0] not in "._" for f in found)

    def table(
        self, name: str, exclude_batch: str | list[str] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Rows of table ``name`` (empty when the table does not exist yet), optionally without some batches."""
        schema = self._schema(name)
        try:
            if BATCH_COL in schema.fieldNames() and self.filled_elsewhere(name):
                batch = F.nullif(F.regexp_extract(F.col("_metadata.file_path"), f"/{BATCH_COL}=([^/]+)/", 1), F.lit(""))
                plain = T.StructType([f for f in schema.fields if f.name != BATCH_COL])
                df = self.spark.read.schema(plain).option("recursiveFileLookup", True).parquet(self.path(name))
                df = df.select(*plain.fieldNames(), F.url_decode(batch).alias(BATCH_COL))
            else:
                df = self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            df = self.spark.createDataFrame([], schema)
        if exclude_batch is not None and BATCH_COL in schema.fieldNames():
            excluded = [exclude_batch] if isinstance(exclude_batch, str) else list(exclude_batch)
            # Rows that another tool loaded have no batch and always stay.
            df = df.filter(~F.coalesce(F.col(BATCH_COL).isin(*excluded), F.lit(False)))
        if not with_batch and BATCH_COL in df.columns:
            df = df.drop(BATCH_COL)
        return df

    def offsets(self, batch: str | list[str], options: Options = DEFAULT) -> dict[str, int]:
        """Id offset of every table from all other batches: its largest id (or row count)."""
        ids = None
        names = []
        for name, id_col in ID_COLUMNS.items():
            if id_col is None:
                continue
            names.append(name)
            if not self.exists(name):
                continue
            part = self.table(name, exclude_batch=batch).select(F.lit(name).alias("t"), F.col(id_col).alias("id"))
            ids = part if ids is None else ids.unionByName(part)
        if ids is None:
            return {name: 0 for name in names}
        value = F.count(F.lit(1)) if options.offset_by_count else F.max("id")
        found = {row["t"]: int(row["offset"] or 0) for row in ids.groupBy("t").agg(value.alias("offset")).collect()}
        return {name: found.get(name, 0) for name in names}

    def write(self, name: str, df: DataFrame, batch: str) -> None:
        """Replace the partitions of ``batch`` (or several, joined by commas) in table ``name`` by the rows of ``df``.

        A batch without rows also loses those that an earlier run wrote.
        """
        if BATCH_COL not in df.columns:
            df = df.withColumn(BATCH_COL, F.lit(batch))
        if self.exists(name):
            written = {r[0] for r in self.table(name, with_batch=True).select(BATCH_COL).distinct().collect()} & set(batch.split(","))
            if written:
                for gone in written - {r[0] for r in df.select(BATCH_COL).distinct().collect()}:
                    df.drop(BATCH_COL).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH_COL}={gone}")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(self.path(name))
        )

    def record(self, batch: str, name: str, rows: int) -> None:
        """Note in the journal that table ``name`` of ``batch`` was written.

        Each entry is one small JSON file written through the Hadoop file
        system of the target, so recording costs no Spark job.
        """
        entry = {
            "load_batch": batch,
            "table_name": name,
            "row_count": rows,
            "written_at": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
        }
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path('_journal')}/{batch}--{name}.json")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        stream = fs.create(path, True)
        stream.write(bytearray(json.dumps(entry).encode("utf-8")))
        stream.close()

    def journal(self) -> DataFrame:
        """Tables written so far: load_batch, table_name, row_count, written_at."""
        try:
            return self.spark.read.schema(JOURNAL_SCHEMA).json(self.path("_journal"))
        except AnalysisException:
            return self.spark.createDataFrame([], JOURNAL_SCHEMA)

    def counts(self) -> DataFrame:
        """Rows per table after a run: table_name, row_count."""
        parts = [
            self.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in TARGET_TABLES
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def reloaded_persons(staged_person: DataFrame, existing_person: DataFrame | None) -> DataFrame | None:
    """Distinct person ids of a batch that are already in the target (None: nothing to check).

    When the staged rows hold several batches, a person in more than one of
    them counts too: loading the batches in order would meet it again.
    """
    known = staged_person.filter(F.col("person_id").isNotNull())
    found = None
    if existing_person is not None:
        ids = known.select("person_id").distinct()
        found = ids.join(existing_person.select("person_id"), "person_id", "left_semi")
    if BATCH_COL in staged_person.columns:
        repeated = (
            known.groupBy("person_id").agg(F.countDistinct(BATCH_COL).alias("_batches"))
            .filter(F.col("_batches") > 1)
            .select("person_id")
        )
        found = repeated if found is None else found.unionByName(repeated).distinct()
    return found


def reject_unlinked_rows(staged: dict[str, DataFrame]) -> DataFrame:
    """Clinical rows without a person, and every edge that touches one of them."""
    parts = []
    for name in CLINICAL_TABLES:
        df = staged[name].filter(F.col("person_id").isNull())
        id_col = ID_COLUMNS[name]
        record = F.col(id_col) if id_col else F.lit(None).cast("bigint")
        parts.append(
            df.select(
                F.lit(name).alias("table_name"), record.alias("record_id"), F.lit("no_person").alias("reason"),
                *_batch(df),
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    touching = staged["fact_relationship"].filter("unlinked")
    edge_rows = touching.select(
        F.lit("fact_relationship").alias("table_name"),
        F.col("fact_id_1").alias("record_id"),
        F.lit("linked_to_rejected").alias("reason"),
        *_batch(touching),
    )
    return rows.unionByName(edge_rows)


def reject_persons(person: DataFrame) -> DataFrame:
    """Persons without an id."""
    return person.filter(F.col("person_id").isNull()).select(
        F.lit("person").alias("table_name"), F.lit(None).cast("bigint").alias("record_id"), F.lit("no_person").alias("reason"),
        *_batch(person),
    )


def shift_edges(edges: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Shift each edge endpoint by the id offset of its own domain."""

    def shifted(domain_col: str, id_col: str):
        expr = F.col(id_col)
        chain = None
        for name, domain in DOMAIN_OF.items():
            cond = F.col(domain_col) == domain
            value = F.col(id_col) + F.lit(offsets.get(name, 0))
            chain = F.when(cond, value) if chain is None else chain.when(cond, value)
        return chain.otherwise(expr).cast("bigint").alias(id_col)

    return edges.select(
        "domain_concept_id_1",
        shifted("domain_concept_id_1", "fact_id_1"),
        "domain_concept_id_2",
        shifted("domain_concept_id_2", "fact_id_2"),
        "relationship_concept_id",
        *_batch(edges),
    )


def _batch(df: DataFrame) -> list[str]:
    """The batch column, when ``df`` carries one."""
    return [BATCH_COL] if BATCH_COL in df.columns else []


def reuse_location_ids(staged_location: DataFrame, existing: DataFrame, offset: int) -> tuple[DataFrame, DataFrame]:
    """Location ids that reuse the id a country already has.

    Returns the rows to append (countries new to the target, each once, in its
    first batch, numbered past ``offset``) and a map from each staged location
    id (and batch) to its final id.  Both tables hold one row per country and
    batch at most.
    """
    by = _batch(staged_location)
    known = existing.groupBy("location_source_value").agg(F.min("location_id").alias("_known"))
    tagged = staged_location.join(known, "location_source_value", "left")
    new = tagged.filter(F.col("_known").isNull())
    if by:
        rank = F.struct(F.when(F.col(BATCH_COL) == "none", 1).otherwise(0).alias("last"), F.col(BATCH_COL).alias("batch"))
        first = new.groupBy("location_source_value").agg(F.min(rank).alias("_first")).select(
            "location_source_value", F.col("_first.last").alias("_last"), F.col("_first.batch").alias(BATCH_COL)
        )
        order = ["_last", BATCH_COL, "location_source_value"]
    else:
        first = new.select("location_source_value").distinct()
        order = ["location_source_value"]
    numbered = assign_dense_ids(first, order, "_new_id").withColumn("_new_id", F.col("_new_id") + F.lit(offset))
    appended = numbered.select(F.col("_new_id").alias("location_id"), "location_source_value", *by)
    mapping = tagged.join(numbered.select("location_source_value", "_new_id"), "location_source_value", "left").select(
        F.col("location_id").alias("_staged_location_id"),
        *[F.col(c).alias(f"_map_{c}") for c in by],
        F.coalesce("_known", "_new_id").cast("bigint").alias("_final_location_id"),
    )
    return appended, mapping


def prepare_load(
    staged: dict[str, DataFrame],
    offsets: dict[str, int],
    options: Options = DEFAULT,
    existing_location: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The rows each CDM table receives: filled, shifted and without rejected rows."""
    out: dict[str, DataFrame] = {}
    loc = staged["location"]
    person = fill_required(staged["person"].filter(F.col("person_id").isNotNull()), "person")
    if options.reuse_locations:
        existing = existing_location if existing_location is not None else loc.limit(0)
        appended, mapping = reuse_location_ids(loc, existing, offsets["location"])
        out["location"] = appended
        keys = [F.col("location_id") == F.col("_staged_location_id")]
        keys += [F.col(c) == F.col(f"_map_{c}") for c in _batch(person)]
        person = person.join(mapping, keys, "left").withColumn("location_id", F.col("_final_location_id"))
        out["person"] = person.select(*CDM_SCHEMAS["person"].fieldNames(), *_batch(person))
    else:
        out["location"] = offset_ids(loc, "location_id", offsets["location"]).select(
            *CDM_SCHEMAS["location"].fieldNames(), *_batch(loc)
        )
        out["person"] = offset_ids(person, "location_id", offsets["location"]).select(
            *CDM_SCHEMAS["person"].fieldNames(), *_batch(person)
        )
    for name in CLINICAL_TABLES:
        df = fill_required(staged[name].filter(F.col("person_id").isNotNull()), name)
        id_col = ID_COLUMNS[name]
        if id_col:
            df = offset_ids(df, id_col, offsets[name])
        out[name] = df.select(*CDM_SCHEMAS[name].fieldNames(), *_batch(df))
    out["fact_relationship"] = shift_edges(staged["fact_relationship"].filter(~F.col("unlinked")), offsets)
    out["rejects"] = reject_unlinked_rows(staged).unionByName(reject_persons(staged["person"]))
    return out


def _checks(name: str, df: DataFrame) -> DataFrame:
    """One row of checks for table ``name``: rows, NULLs in required columns, id range."""
    id_col = ID_COLUMNS.get(name)
    required = list(REQUIRED_DEFAULTS.get(name, {}))
    if name not in ("location", "fact_relationship", "rejects"):
        required.append("person_id")
    nulls = F.lit(0).cast("bigint")
    for c in required:
        nulls = nulls + F.sum(F.col(c).isNull().cast("bigint"))
    lo = F.min(id_col).cast("bigint") if id_col else F.lit(None).cast("bigint")
    hi = F.max(id_col).cast("bigint") if id_col else F.lit(None).cast("bigint")
    null_ids = F.sum(F.col(id_col).isNull().cast("bigint")) if id_col else F.lit(0).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        nulls.alias("null_required"),
        lo.alias("lo"),
        hi.alias("hi"),
        null_ids.alias("null_ids"),
    ).select(F.lit(name).alias("table_name"), "*")


def validate(rows: dict[str, DataFrame], offsets: dict[str, int]) -> dict[str, int]:
    """Check every table before anything is written, in one job; returns the row counts.

    Ids must run offset+1..offset+n without NULLs, rejected rows included, and required columns
    (person included) must be filled.
    """
    # Rows without a person took part in the numbering before they were rejected.
    rejected = {
        r["table_name"]: r
        for r in rows["rejects"].filter(F.col("reason") == "no_person").groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("record_id").alias("lo"), F.max("record_id").alias("hi")).collect()
    }
    merged = None
    for name in TARGET_TABLES:
        part = _checks(name, rows[name])
        merged = part if merged is None else merged.unionByName(part)
    counts: dict[str, int] = {}
    problems = []
    for r in merged.collect():
        name, n = r["table_name"], int(r["n"])
        counts[name] = n
        if r["null_required"]:
            problems.append(f"{name}: NULL in required columns")
        id_col = ID_COLUMNS.get(name)
        if id_col and n:
            base = offsets.get(name, 0)
            lo, hi = r["lo"], r["hi"]
            if name in rejected:
                out = rejected[name]
                n, lo, hi = n + out["n"], min(lo, base + out["lo"]), max(hi, base + out["hi"])
            if r["null_ids"] or lo != base + 1 or hi != base + n:
                problems.append(f"{name}: {id_col} not {base + 1}..{base + n}")
    if problems:
        raise ValueError("; ".join(problems))
    return counts


def load_batch(
    target: CdmTarget,
    staged: dict[str, DataFrame],
    batch: str | list[str],
    options: Options = DEFAULT,
    stop_after: int | None = None,
    check: bool = True,
    replacing: bool = False,
) -> dict[str, int]:
    """Load staged tables into ``target`` as ``batch``; returns the frozen offsets.

    ``batch`` may be a list when the staged tables carry a ``load_batch``
    column: all those batches then load in one pass, with the ids they would
    get loaded one after another.  Raises ``ReloadedCaseError`` before any
    write when a person of the load is already in the target (outside the
    partitions being replaced), unless the caller is ``replacing`` those persons.
    """
    batches = [batch] if isinstance(batch, str) else list(batch)
    offsets = target.offsets(batches, options)
    existing = target.table("person", exclude_batch=batches) if target.exists("person") and not replacing else None
    reloaded = reloaded_persons(staged["person"], existing)
    if reloaded is not None and reloaded.limit(1).count() > 0:
        raise ReloadedCaseError(f"batch {batch!r} holds persons already in the target")
    foreign = [name for name in CDM_TABLES if target.filled_elsewhere(name)]
    if foreign:
        raise ValueError(f"{', '.join(foreign)} under {target.root} hold files of another tool; add to them with plans.append")
    existing_location = (
        target.table("location", exclude_batch=batches) if options.reuse_locations and target.exists("location") else None
    )
    rows = prepare_load(staged, offsets, options, existing_location)
    counts = validate(rows, offsets) if check else {}
    batch = ",".join(batches)
    if stop_after is not None:
        for name in TARGET_TABLES[:stop_after]:
            target.write(name, rows[name], batch)
            target.record(batch, name, counts.get(name, -1))
        raise ConversionStopped(f"stopped after {stop_after} tables of batch {batch!r}")

    def task(name: str):
        def run() -> None:
            target.write(name, rows[name], batch)
            target.record(batch, name, counts.get(name, -1))

        return run

    for wave in WRITE_ORDER:
        run_concurrently({name: task(name) for name in wave})
    return offsets
