"""Streaming jobs: each reads the demographic rows of a source folder as a file stream.

The stream runs until every file present is processed (an available-now
trigger), then the maintained table is returned.  Rerunning with the same
checkpoint resumes from the recorded progress without losing or repeating rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.jobs import context
from pharmacdm.session import new_workspace
from pharmacdm.sources.sinks import read_layer, write_layer
from pharmacdm.streaming import demo_stream as ds
from pharmacdm.streaming import weekly_reports as weekly


def demo_source(spark: SparkSession, source: str) -> DataFrame:
    """The demo table of ``source`` as a stream: a folder of files, or a single ``demo.parquet`` file.

    All files that have arrived make one micro-batch.  Each micro-batch visits all of the
    state, so one for each file would cost the files times the state; and files that
    hold rows of the same loads are only judged together when they are read together.
    """
    context.inputs(spark, source)
    folder = f"{source.rstrip('/')}/demo.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return ds.read_demo_stream(spark, source, glob="demo.parquet", max_files_per_trigger=None)
    return ds.read_demo_stream(spark, folder, max_files_per_trigger=None)


def _run(spark: SparkSession, updates: DataFrame, label: str) -> str:
    work = new_workspace(spark, label)
    query = ds.run_to_log(updates, f"{work}/log", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/log"


def stream_ingest_demo(spark: SparkSession, source: str) -> DataFrame:
    """Latest demographic row per report, maintained from the stream."""
    log = _run(spark, ds.latest_demo_updates(demo_source(spark, source)), "stream-demo")
    return ds.current_demo(spark, log)


def stream_quarterly_report_counts(spark: SparkSession, source: str) -> DataFrame:
    """Running reports and rows per quarter of FDA receipt."""
    log = _run(spark, ds.quarterly_updates(demo_source(spark, source)), "stream-quarters")
    return ds.current_quarterly_counts(spark, log)


def _weekly_reports(spark: SparkSession, source: str) -> DataFrame:
    work = new_workspace(spark, "stream-weeks")
    weekly.count_weeks(demo_source(spark, source), f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return weekly.weekly_reports(spark, f"{work}/state")


def stream_late_report_watermark(spark: SparkSession, source: str) -> DataFrame:
    """Report rows per receipt week without those that arrive later than the watermark of their load allows."""
    return _weekly_reports(spark, source).filter("n_rows > 0").select("week_start", "n_rows")


def stream_weekly_distinct_reports(spark: SparkSession, source: str) -> DataFrame:
    """Distinct reports per receipt week, and the rows that came too late to count."""
    return _weekly_reports(spark, source).select("week_start", "n_reports", "n_late_rows")


def stream_upsert_person(spark: SparkSession, source: str) -> DataFrame:
    """One person per case from its newest report version, maintained from the stream."""
    log = _run(spark, ds.person_versions(demo_source(spark, source)), "stream-person")
    return ds.person_from_versions(ds.current_person_versions(spark, log))


def merge_new_versions_into_person(spark: SparkSession, source: str) -> DataFrame:
    """Build persons from reports loaded before 2015, then merge the later reports into them."""
    demo = context.inputs(spark, source)["demo"]
    cutoff = F.col("_ingest_ts") < F.lit("2015-01-01 00:00:00").cast("timestamp")
    work = new_workspace(spark, "merge-person")
    write_layer(ds.person_versions(demo.filter(cutoff)), work, "person_v1")
    merged = ds.merge_person_versions(read_layer(spark, work, "person_v1"), demo.filter(~cutoff))
    write_layer(merged, work, "person_v2")
    return ds.person_from_versions(read_layer(spark, work, "person_v2"))
