"""Language identification by averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.samples import held_out, per_label
from pharmacdm.llm.words import LOWER, text_buffers, text_slices

#: Labelled texts of each language that the model is fitted on, at most.
SAMPLE_ROWS = 600
#: Share of correct predictions that accepted ones must reach on texts the embeddings did not see.
PRECISION = 0.995
UNKNOWN = "und"
_SIZES = (2, 3, 4)
_BUCKETS = 1 << 15
_WIDTH = 16


def _subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each size the buckets of the runs of so many bytes, one for each byte that starts one."""
    padded = np.concatenate((LOWER[data], np.full(max(_SIZES), 32, np.uint8))).astype(np.uint32)
    run = padded[: len(data)].copy()
    for at in range(1, max(_SIZES)):
        run = run * np.uint32(0x01000193) ^ padded[at : at + len(data)]
        if at + 1 in _SIZES:
            yield ((run * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64) + _BUCKETS * _SIZES.index(at + 1)


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    buckets, counts = np.unique(np.concatenate([*_subwords(data), np.zeros(0, np.int64)]), return_counts=True)
    return buckets, counts / max(1, len(data))


def fit_language(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray, np.ndarray, float, float] | None:
    """Fit on rows of doc_id, text and lang; returns languages, subword scores, intercepts, sharpness and least score, or None without rows.

    Embeddings and softmax are trained by stochastic gradient descent on four of
    five sample rows.  The rest sets how sharp the probabilities are and from
    which score on a prediction is accepted.  As the softmax is linear, each
    subword's embedding is turned into its score for each language.
    """
    sample = per_label(documents, documents.filter("lang is not null"), "lang", sample_rows)
    if not sample:
        return None
    languages = sorted({lang for _, lang in sample})
    random = np.random.default_rng(7)
    bags = [(*_bag(text), languages.index(lang)) for text, lang in sample]
    order = random.permutation(len(bags))
    train, check = (order[len(bags) // 5 :], order[: len(bags) // 5]) if len(bags) >= 20 else (order, order)
    embeddings = random.normal(0, 0.1, (_BUCKETS * len(_SIZES), _WIDTH))
    weights, intercepts = random.normal(0, 0.1, (_WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(6):
        rate = 2.0 * (1 - epoch / 6)
        for i in random.permutation(train):
            buckets, shares, label = bags[i]
            mean = shares @ embeddings[buckets]
            p = np.exp((z := mean @ weights + intercepts) - z.max())
            error = p / p.sum()
            error[label] -= 1
            embeddings[buckets] -= rate * shares[:, None] * (weights @ error)
            weights -= rate * 0.1 * np.outer(mean, error)
            intercepts -= rate * 0.01 * error
    scores = embeddings @ weights
    logits = np.array([bags[i][1] @ scores[bags[i][0]] + intercepts for i in check])
    labels = np.array([bags[i][2] for i in check])

    def likelihoods(sharpness: float) -> np.ndarray:
        p = np.exp(sharpness * (logits - logits.max(1, keepdims=True)))
        return p / p.sum(1, keepdims=True)

    sharpness = max((0.25, 0.5, 1, 2, 4, 8), key=lambda s: np.log(likelihoods(s)[np.arange(len(labels)), labels] + 1e-9).sum())
    best = likelihoods(sharpness)
    right = (best.argmax(1) == labels)[np.argsort(-best.max(1))]
    kept = np.flatnonzero(np.cumsum(right) >= PRECISION * np.arange(1, len(right) + 1))
    least = float(np.sort(best.max(1))[::-1][kept[-1]]) if len(kept) else 1.0
    return languages, scores.T.copy(), intercepts, float(sharpness), least


def identify_language(documents: DataFrame, model: tuple | None) -> DataFrame:
    """Add lang_pred, score and accepted to ``documents`` by their whole texts.

    A null text, or one without any letter, is of unknown language, ``und``, with
    score 0, as are all texts without a model.  ``accepted`` is false where the
    score is below the calibrated limit.  Columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "accepted")
    unknown = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)}
    if model is None:
        return documents.withColumns(unknown)
    languages, scores, intercepts, sharpness, least = model
    names = np.array(languages, dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(languages)))]
            for rows in text_slices(batch.column("text"), 1_000_000):
                data, offsets = text_buffers(batch.column("text")[rows])
                sums = np.zeros((len(offsets) - 1, len(languages)))
                for buckets in _subwords(data):
                    for language, own in enumerate(scores):
                        total = np.concatenate(([0], np.cumsum(own[buckets])))
                        sums[:, language] += total[offsets[1:]] - total[offsets[:-1]]
                found.append(sums / np.maximum(1, np.diff(offsets))[:, None] + intercepts)
            logits = sharpness * np.concatenate(found)
            p = np.exp(logits - logits.max(1, keepdims=True, initial=-np.inf))
            p /= p.sum(1, keepdims=True)
            score = p.max(1, initial=0)
            columns = (pa.array(names[p.argmax(1)], pa.string()), pa.array(score), pa.array(score >= least))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    predicted = documents.mapInArrow(predict, documents.withColumns(unknown).schema)
    return predicted.withColumns({c: F.when(readable, F.col(c)).otherwise(v) for c, v in unknown.items()})


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of their lang column."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet")).select("doc_id", "text", "lang")
    model = fit_language(documents.filter(~held_out("doc_id", 4, 2)))
    return identify_language(documents.drop("lang"), model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")
