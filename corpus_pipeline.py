"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns what it
keeps of them, with the same columns; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.near_duplicates import near_duplicate_groups
from pharmacdm.llm.packing import pack_documents, sequence_pieces, training_sequences
from pharmacdm.llm.personal_data import redact
from pharmacdm.llm.phrase_index import contamination_report
from pharmacdm.llm.store import outcome
from pharmacdm.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold; the model learns from the ``labels`` table."""
    model = fit_toxicity(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    return score_toxicity(docs, model).filter(F.col("toxicity") < THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.  Rows without doc_id stay."""
    named = outcome(lambda: near_duplicate_groups(docs).filter("doc_id = component_id").groupBy("doc_id").count(), "kept")
    once = docs.join(named.filter("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(named.filter("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.filter("doc_id is null")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    found = outcome(lambda: contamination_report(docs, benchmark).filter("contaminated").select("doc_id"), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids with their place in training sequences; the whole sequences are stored."""
    return sequence_pieces(outcome(lambda: training_sequences(pack_documents(docs)), "sequences"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored, and then replaces that of the stage before."""

    def after(stages: list) -> DataFrame:
        if not stages:
            return spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
        name, stage = stages[-1]
        return outcome(lambda: stage(spark, after(stages[:-1]), sf_dir), name)

    return STAGES[-1][1](spark, after(STAGES[:-1]), sf_dir)
