"""Reports per receipt week while demographic rows arrive in loads, late rows kept apart.

Rows loaded in one calendar quarter form a load.  Its watermark is the latest
receipt date of all earlier loads minus a delay, and a row is late if its week ended before
that.  The rule looks at loads, not at micro-batches, so it does not matter how a load
is cut into files or whether several loads arrive at once.

Each micro-batch adds its counts to a log and stores the report ids of the
weeks that are still open; those of closed weeks are forgotten.  What a
micro-batch writes lies under its own number and is made only from what earlier ones
wrote, so one that is repeated after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pharmacdm.functions import rules
from pharmacdm.sources.sinks import run_concurrently

#: Days that a report may arrive after the latest one.
DELAY_DAYS = 28

_LOADS = "load string, latest date"
_OPEN = "week_start date, primaryid string"
_WEEKS = "week_start date, n_rows bigint, n_reports bigint, n_late_rows bigint"


def _received(rows: DataFrame) -> DataFrame:
    """load, week_start (a Monday), received and primaryid of the rows with a readable receipt date."""
    received = rules.parse_report_date(F.col("fda_dt"))
    load = F.concat(F.year("_ingest_ts").cast("string"), F.lit("Q"), F.quarter("_ingest_ts").cast("string"))
    dated = rows.select(load.alias("load"), "primaryid", received.alias("received")).filter("received is not null")
    return dated.withColumn("week_start", F.date_trunc("week", "received").cast("date"))


def _watermarks(loads: DataFrame, delay_days: int) -> DataFrame:
    """The watermark of each load: load, watermark.  There is one row for each quarter."""
    earlier = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    latest = loads.groupBy("load").agg(F.max("latest").alias("latest"))
    return latest.select("load", F.date_sub(F.max("latest").over(earlier), delay_days).alias("watermark"))


def count_weeks(stream: DataFrame, state: str, checkpoint: str, delay_days: int = DELAY_DAYS) -> StreamingQuery:
    """Count the demographic rows of ``stream`` by week into the log below ``state`` and stop at the last file."""
    spark = stream.sparkSession

    def before(name: str, schema: str, batch_id: int) -> DataFrame:
        """What earlier micro-batches wrote."""
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{state}/{name}/{n}" for n in range(batch_id)))

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = _received(batch).persist()
        new_loads = rows.groupBy("load").agg(F.max("received").alias("latest"))
        loads = before("loads", _LOADS, batch_id).unionByName(new_loads)
        marks = _watermarks(loads, delay_days)
        late = F.col("watermark").isNotNull() & (F.date_add("week_start", 6) < F.col("watermark"))
        judged = rows.join(F.broadcast(marks), "load").withColumn("late", late)
        open_ids = spark.read.schema(_OPEN).parquet(f"{state}/open/{batch_id - 1}") if batch_id else before("open", _OPEN, 0)
        fresh = judged.filter("not late").select("week_start", "primaryid").distinct().join(open_ids, ["week_start", "primaryid"], "left_anti")
        rows_by_week = judged.groupBy("week_start").agg(
            F.count_if(~F.col("late")).alias("n_rows"), F.lit(0).cast("bigint").alias("n_reports"), F.count_if("late").alias("n_late_rows")
        )
        none = F.lit(0).cast("bigint")
        reports_by_week = fresh.groupBy("week_start").agg(none.alias("n_rows"), F.count("*").alias("n_reports"), none.alias("n_late_rows"))
        closed_before = marks.agg(F.max_by("watermark", "load").alias("closed_before"))
        still_open = open_ids.unionByName(fresh).join(F.broadcast(closed_before)).filter(
            F.col("closed_before").isNull() | (F.date_add("week_start", 6) >= F.col("closed_before"))
        )
        written = {
            "loads": new_loads,
            "weeks": rows_by_week.unionByName(reports_by_week),
            "open": still_open.select("week_start", "primaryid"),
        }
        run_concurrently({name: lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{state}/{name}/{batch_id}") for name, df in written.items()})
        rows.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return writer.trigger(availableNow=True).start()


def weekly_reports(spark: SparkSession, state: str) -> DataFrame:
    """The counts so far: week_start, n_rows and n_reports (distinct reports) in time, n_late_rows."""
    log = spark.read.schema(_WEEKS).option("recursiveFileLookup", True).parquet(f"{state}/weeks")
    return log.groupBy("week_start").agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_reports", "n_late_rows")))
