"""Streaming ingestion: results equal the batch answer, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pharmacdm.functions import rules
from pharmacdm.jobs import streams
from pharmacdm.operators.relational import latest_per_key
from pharmacdm.schemas import INPUT_SCHEMAS
from pharmacdm.sources.inputs import read_table
from pharmacdm.streaming import demo_stream as ds
from pharmacdm.streaming import weekly_reports as weekly


def _deliver(df, folder: str, part: int) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{part}")


def test_latest_demo_and_counts_survive_restart(spark, data_dir, workdir):
    demo = read_table(spark, os.path.join(data_dir, "odd"), "demo")
    cut1, cut2 = demo.selectExpr("percentile(_ingest_seq, array(0.4, 0.7))").collect()[0][0]
    pieces = [
        demo.filter(F.col("_ingest_seq") <= cut1),
        demo.filter((F.col("_ingest_seq") > cut1) & (F.col("_ingest_seq") <= cut2)),
        demo.filter(F.col("_ingest_seq") > cut2),
    ]
    arrivals = f"{workdir}/arrivals"
    for i, piece in enumerate(pieces[:2]):
        _deliver(piece, arrivals, i)
    log, checkpoint = f"{workdir}/log", f"{workdir}/checkpoint"
    qlog, qcheck = f"{workdir}/qlog", f"{workdir}/qcheckpoint"

    def run() -> None:
        stream = ds.read_demo_stream(spark, f"{arrivals}/*")
        ds.run_to_log(ds.latest_demo_updates(stream), log, checkpoint).awaitTermination()
        stream = ds.read_demo_stream(spark, f"{arrivals}/*")
        ds.run_to_log(ds.quarterly_updates(stream), qlog, qcheck).awaitTermination()

    run()
    _deliver(pieces[2], arrivals, 2)
    run()
    run()
    expected = sorted(tuple(r) for r in latest_per_key(demo, ["primaryid"]).collect())
    assert sorted(tuple(r) for r in ds.current_demo(spark, log).collect()) == expected
    counts = {r["quarter"]: (r["n_reports"], r["n_rows"]) for r in ds.current_quarterly_counts(spark, qlog).collect()}
    from pharmacdm.plans.analytics import quarter_of

    batch = demo.groupBy(quarter_of(F.col("fda_dt")).alias("q")).agg(
        F.countDistinct("primaryid").alias("r"), F.count(F.lit(1)).alias("n")
    )
    assert counts == {r["q"]: (r["r"], r["n"]) for r in batch.collect()}


def test_person_upsert_equals_batch_merge(spark, data_dir, workdir):
    demo = read_table(spark, os.path.join(data_dir, "sf0.001"), "demo")
    arrivals = f"{workdir}/arrivals"
    _deliver(demo.filter(F.col("_ingest_ts") < "2015-01-01"), arrivals, 0)
    _deliver(demo.filter(F.col("_ingest_ts") >= "2015-01-01"), arrivals, 1)
    stream = ds.read_demo_stream(spark, f"{arrivals}/*")
    ds.run_to_log(ds.person_versions(stream), f"{workdir}/log", f"{workdir}/ck").awaitTermination()
    streamed = ds.person_from_versions(ds.current_person_versions(spark, f"{workdir}/log"))
    early = ds.person_versions(demo.filter(F.col("_ingest_ts") < "2015-01-01"))
    merged = ds.person_from_versions(ds.merge_person_versions(early, demo.filter(F.col("_ingest_ts") >= "2015-01-01")))
    whole = ds.person_from_versions(ds.person_versions(demo))
    expected = sorted(tuple(r) for r in whole.collect())
    assert sorted(tuple(r) for r in streamed.collect()) == expected
    assert sorted(tuple(r) for r in merged.collect()) == expected
    assert len(expected) == len({r[0] for r in expected})


def _weeks(rows):
    """Distinct reports in time, rows in time and late rows by week, load after load."""
    loads = {}
    for r in rows:
        if r["received"]:
            loads.setdefault((r["_ingest_ts"].year, (r["_ingest_ts"].month - 1) // 3), []).append(r)
    weeks, latest = {}, None
    for _, load in sorted(loads.items()):
        mark = latest and latest - dt.timedelta(28)
        for r in load:
            monday = r["received"] - dt.timedelta(r["received"].weekday())
            reports, counts = weeks.setdefault(monday, (set(), [0, 0]))
            late = mark is not None and monday + dt.timedelta(6) < mark
            counts[late] += 1
            if not late:
                reports.add(r["primaryid"])
        latest = max([r["received"] for r in load] + [latest or dt.date.min])
    return {monday: (len(reports), *counts) for monday, (reports, counts) in weeks.items()}


def test_weekly_reports_by_load(spark, data_dir, workdir):
    """One file, files that cut loads in two, and a stop in between all give the plain version's counts."""
    demo = read_table(spark, os.path.join(data_dir, "odd"), "demo")
    rows = demo.select("primaryid", "_ingest_ts", "_ingest_seq", rules.parse_report_date(F.col("fda_dt")).alias("received")).collect()
    expected = _weeks(rows)
    assert sum(late for _, _, late in expected.values()) > 0
    order = sorted((r["_ingest_ts"], r["_ingest_seq"]) for r in rows)
    cuts = [order[len(order) * i // 4] for i in (1, 2, 3)]

    def found(state):
        return {r["week_start"]: (r["n_reports"], r["n_rows"], r["n_late_rows"]) for r in weekly.weekly_reports(spark, state).collect()}

    def count(name):
        stream = ds.read_demo_stream(spark, f"{workdir}/{name}/*")
        weekly.count_weeks(stream, f"{workdir}/{name}-state", f"{workdir}/{name}-checkpoint").awaitTermination()
        return found(f"{workdir}/{name}-state")

    _deliver(demo, f"{workdir}/whole", 0)
    assert count("whole") == expected
    place = F.struct("_ingest_ts", "_ingest_seq")
    part = sum((place >= F.struct(F.lit(ts), F.lit(seq).cast("bigint"))).cast("int") for ts, seq in cuts)
    for i in range(4):
        _deliver(demo.filter(part == i), f"{workdir}/parts", i)
        if i in (1, 3):
            partly = count("parts")
    assert partly == expected and count("parts") == expected
    # Of closed weeks no report ids are kept.
    kept = spark.read.parquet(f"{workdir}/parts-state/open/3").agg(F.min("week_start")).first()[0]
    assert kept > min(expected)


def test_waiting_files_with_rows_of_the_same_loads(spark, data_dir, tmp_path):
    """Loads are told apart by time, not by file, however many files wait."""
    odd = os.path.join(data_dir, "odd")
    for name in INPUT_SCHEMAS:
        if name != "demo":
            os.symlink(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    demo = read_table(spark, odd, "demo")
    demo.repartition(3, "_ingest_seq").write.parquet(f"{tmp_path}/demo.parquet")
    rows = demo.select("primaryid", "_ingest_ts", rules.parse_report_date(F.col("fda_dt")).alias("received")).collect()
    expected = {week: (reports, late) for week, (reports, _, late) in _weeks(rows).items()}
    found = streams.stream_weekly_distinct_reports(spark, str(tmp_path)).collect()
    assert {r["week_start"]: (r["n_reports"], r["n_late_rows"]) for r in found} == expected


def test_late_rows_of_made_up_deliveries(spark, workdir):
    from tests.golden import frame

    columns = ["primaryid", "caseid", "fda_dt", "_ingest_seq"]
    loads = [
        ("2014-01-15", [("11", "1", "20140106", 1), ("12", "1", "20140301", 2)]),
        # The watermark is 1 February: the week of 7 January is closed, that of 25 February is open.
        ("2014-04-15", [("13", "1", "20140107", 3), ("14", "1", "20140225", 4), ("14", "1", "20140226", 5)]),
    ]
    for i, (day, rows) in enumerate(loads):
        _deliver(frame(spark, "demo", columns, rows).withColumn("_ingest_ts", F.lit(day).cast("timestamp")), f"{workdir}/weeks", i)
    stream = ds.read_demo_stream(spark, f"{workdir}/weeks/*")
    weekly.count_weeks(stream, f"{workdir}/state", f"{workdir}/checkpoint").awaitTermination()
    found = {str(r["week_start"]): (r["n_rows"], r["n_reports"], r["n_late_rows"]) for r in weekly.weekly_reports(spark, f"{workdir}/state").collect()}
    assert found == {"2014-01-06": (1, 1, 1), "2014-02-24": (3, 2, 0)}
