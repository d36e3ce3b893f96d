"""Structured Streaming ingestion of demographic report rows.

Report files arrive over time.  Each job below reads them with a file stream
source, keeps its running state in Spark's state store (checkpointed, so a
stopped query resumes where it left off), and writes every micro-batch's
updated keys to an update log partitioned by batch id.  Rewriting a batch id
replaces its partition, so a batch replayed after a failure is written once.
The current table is a view over the log: for each key, its latest update.

The log keeps each micro-batch's cost proportional to the rows it changed,
instead of rewriting the whole table on every trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pharmacdm.functions import rules, vocab
from pharmacdm.plans.analytics import quarter_of
from pharmacdm.schemas import INPUT_SCHEMAS

BATCH_ID = "stream_batch"
DEMO_COLUMNS = INPUT_SCHEMAS["demo"].fieldNames()


def read_demo_stream(
    spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Demographic rows of the Parquet files under ``path`` as a stream, oldest file first.

    None for ``max_files_per_trigger`` takes all files that have arrived in one micro-batch.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["demo"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: replace the update-log partition of this batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_ID)
            .parquet(log_path)
        )

    return write


def run_to_log(
    updates: DataFrame, log_path: str, checkpoint: str, output_mode: str = "update", available_now: bool = True
) -> StreamingQuery:
    """Start ``updates`` writing into the update log at ``log_path``.

    With ``available_now`` the query processes every file present and stops.
    """
    writer = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_writer(log_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest(log: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", BATCH_ID)


# ----------------------------------------------------------------- latest row per report


def latest_demo_updates(stream: DataFrame) -> DataFrame:
    """Running latest row per primaryid: the row with the largest ``_ingest_seq`` seen so far."""
    row = F.struct(*[F.col(c) for c in DEMO_COLUMNS])
    return stream.groupBy("primaryid").agg(F.max_by(row, F.col("_ingest_seq")).alias("_row")).select("_row.*")


def current_demo(spark: SparkSession, log_path: str) -> DataFrame:
    """The maintained table: one row per primaryid, its latest update."""
    log = spark.read.parquet(log_path)
    return _latest(log, ["primaryid"], [F.col("_ingest_seq").desc()]).select(*DEMO_COLUMNS)


# ----------------------------------------------------------------- reports per receipt quarter


def quarterly_updates(stream: DataFrame) -> DataFrame:
    """Running row count per (receipt quarter, primaryid); late rows still count in their quarter."""
    return stream.groupBy(quarter_of(F.col("fda_dt")).alias("quarter"), "primaryid").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def current_quarterly_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """quarter, n_reports (distinct primaryid) and n_rows from the latest count of every key."""
    log = spark.read.parquet(log_path)
    latest = _latest(log, ["quarter", "primaryid"], [F.col(BATCH_ID).desc()])
    return latest.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


# ----------------------------------------------------------------- one person per case


def version_key() -> Column:
    """Sort key of a report version: numeric caseversion first (largest wins), then load order."""
    version = rules.as_long(F.col("caseversion"))
    return F.struct(
        version.isNotNull().alias("numeric"),
        version.alias("version"),
        F.col("_ingest_seq").alias("seq"),
    )


def person_versions(rows: DataFrame) -> DataFrame:
    """Per all-digit caseid, its current report version (largest key) with the fields a person needs."""
    kept = rows.filter(F.col("caseid").rlike(r"^[0-9]+\z"))
    payload = F.struct(version_key().alias("key"), "primaryid", "sex", "age", "age_cod", "event_dt")
    return kept.groupBy("caseid").agg(F.max(payload).alias("_v")).select("caseid", "_v.*")


def person_from_versions(versions: DataFrame) -> DataFrame:
    """person_id, primaryid, gender_concept_id and year_of_birth from each case's own current row."""
    event_date = rules.parse_report_date(rules.repair_event_date(F.col("event_dt")))
    return versions.select(
        rules.as_long(F.col("caseid")).alias("person_id"),
        "primaryid",
        vocab.map_gender(F.col("sex")).alias("gender_concept_id"),
        rules.birth_year(rules.clean_age(F.col("age")), F.col("age_cod"), event_date).alias("year_of_birth"),
    )


def current_person_versions(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.parquet(log_path)
    return _latest(log, ["caseid"], [F.col("key").desc()])


def merge_person_versions(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge later report rows into stored person versions: each case keeps its newest version.

    Matched cases are updated when a new row has a larger version key and new
    cases are inserted; the result equals building from all rows at once.
    """
    candidates = target.unionByName(person_versions(new_rows))
    return _latest(candidates, ["caseid"], [F.col("key").desc()])
