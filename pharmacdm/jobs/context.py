"""Inputs, layers and converted targets shared by the jobs of one session.

Building the standard and staged layers is the expensive part of most jobs,
so it happens once per session and source folder; every job that reads the
staged CDM tables then starts from the stored layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmacdm.options import DEFAULT
from pharmacdm.plans.convert import convert_batch, split_even_odd
from pharmacdm.plans.load import CdmTarget, load_batch
from pharmacdm.plans.stage import build_layers, write_staged
from pharmacdm.plans.standardize import standardize
from pharmacdm.session import apply_recommended_conf, new_workspace
from pharmacdm.sources.inputs import read_inputs, source_state

_layers: dict[tuple[str, str], tuple[dict[str, DataFrame], dict[str, DataFrame]]] = {}
_single: dict[tuple[str, str], dict[str, DataFrame]] = {}
_targets: dict[tuple[str, str], CdmTarget] = {}
_filled: dict[tuple[str, str], tuple[DataFrame, dict[str, DataFrame], dict[str, int]]] = {}


def _key(spark: SparkSession, source: str, tag: str = "") -> tuple[str, str]:
    """Names what is stored for the present files of ``source``; changed files count as another source."""
    return (spark.sparkContext.applicationId, f"{source.rstrip('/')}#{source_state(spark, source)}#{tag}")


def inputs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The input tables, read after applying the settings the conversion relies on."""
    apply_recommended_conf(spark)
    return read_inputs(spark, source)


def standard(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The seven standard tables: the stored layer when this session has one, else lazy plans."""
    key = _key(spark, source)
    if key in _layers:
        return _layers[key][0]
    return standardize(inputs(spark, source), DEFAULT)


def layers(spark: SparkSession, source: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Stored standard and staged layers of the whole input (built once per session)."""
    key = _key(spark, source)
    if key not in _layers:
        _layers[key] = build_layers(spark, inputs(spark, source), new_workspace(spark, "layers"))
    return _layers[key]


def staged(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """The stored staged tables; when some are named and the session has no whole layer yet, only those are built.

    Ids do not depend on which tables are built together.
    """
    key = _key(spark, source)
    if not names or key in _layers:
        return layers(spark, source)[1]
    built = _single.setdefault(key, {})
    missing = [name for name in names if name not in built]
    if missing:
        built.update(write_staged(spark, standard(spark, source), new_workspace(spark, "staged"), tables=missing))
    return built


def converted(spark: SparkSession, source: str, fresh: bool = False) -> tuple[CdmTarget, DataFrame]:
    """A CDM target holding the whole input converted into an empty target, and its counts.

    The standard and staged layers the conversion stores become the session's
    layers, so jobs over the staged tables do not build them again.
    """
    key = _key(spark, source, "converted")
    if fresh or key not in _targets:
        work = new_workspace(spark, "convert")
        layers_built = build_layers(spark, inputs(spark, source), f"{work}/layers/all")
        target = CdmTarget(spark, f"{work}/target")
        load_batch(target, layers_built[1], "all")
        _layers[_key(spark, source)] = layers_built
        _targets[key] = target
    target = _targets[key]
    return target, target.counts()


def filled(spark: SparkSession, source: str) -> tuple[DataFrame, dict[str, DataFrame], dict[str, int]]:
    """Even-digit reports converted into an empty target, then the others into the filled target.

    Returns the rows per table before and after the second batch, the second
    batch's staged tables and the offsets frozen for it (run once per session).
    """
    key = _key(spark, source, "filled")
    if key not in _filled:
        work = new_workspace(spark, "filled")
        first, second = split_even_odd(inputs(spark, source))
        target = CdmTarget(spark, f"{work}/target")
        convert_batch(spark, first, target, f"{work}/layers", batch="A")
        before = target.counts().withColumnRenamed("row_count", "rows_before")
        before = spark.createDataFrame(before.collect(), before.schema)
        staged_second, offsets = convert_batch(spark, second, target, f"{work}/layers", batch="B")
        after = target.counts().withColumnRenamed("row_count", "rows_after")
        counts = before.join(after, "table_name").select("table_name", "rows_before", "rows_after")
        _filled[key] = (counts, staged_second, offsets)
    return _filled[key]
