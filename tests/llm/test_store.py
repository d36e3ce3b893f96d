"""Intermediate results go once the outcome of their step is stored."""

import os
from urllib.parse import urlparse

import corpus_pipeline
from pharmacdm.llm.store import outcome, stored
from pharmacdm.session import checkpoint_root

TEXTS = "doc_id bigint, text string"


def _folders(spark):
    root = f"{urlparse(checkpoint_root(spark)).path}/pharmacdm"
    return set(os.listdir(root)) if os.path.exists(root) else set()


def test_outcome_replaces_its_steps(spark):
    before = _folders(spark)
    kept = stored(spark.range(3), "other")

    def build():
        inner = outcome(lambda: stored(spark.range(5), "deep").filter("id > 0"), "inner")
        return inner.union(stored(kept, "step"))

    result = outcome(build, "result")
    assert sorted(r.id for r in result.collect()) == [0, 1, 1, 2, 2, 3, 4]
    assert sorted(name.split("-")[0] for name in _folders(spark) - before) == ["other", "result"]


def test_pipeline_stages_leave_only_their_outcome(spark, tmp_path):
    text = "the quick brown fox jumps over one lazy dog today again"
    spark.createDataFrame([(1, text)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"so {text}"), (2, "another text of a few words"), (3, "Another text of a few words"), (4, None)], TEXTS)
    before = _folders(spark)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    clean = corpus_pipeline.drop_contaminated(spark, once, str(tmp_path))
    packed = corpus_pipeline.pack_sequences(spark, clean, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == [2, 4]
    assert sorted(name.split("-")[0] for name in _folders(spark) - before) == ["contaminated", "kept", "sequences"]
