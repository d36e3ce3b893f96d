"""Toxicity by how much better text compresses with a dictionary of toxic language.

Two zstandard dictionaries are trained, one on toxic and one on ordinary texts.
Each word of a text, with the spaces around it, is a window that is compressed
with both.  Bytes saved by the toxic dictionary speak for toxicity; a logistic
regression calibrates them to a probability.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.samples import held_out, per_label
from pharmacdm.llm.words import ALPHANUMERIC, find_words, hash_spans, text_slices

#: Labelled rows of each label that the model is fitted on, at most.
SAMPLE_ROWS = 1000
#: Probability from which a text is called toxic.
THRESHOLD = 0.7
#: Bytes of a dictionary.
DICTIONARY_BYTES = 1500
#: Log-likelihood ratio from which a fragment counts as typical of toxic texts.
LEAST_EVIDENCE = 9.0
#: Follows each window and is in both dictionaries, so that a window is long enough to be compressed.
_FRAME = b"|0123456789=abcdefghijklmnopqrstuvwxyz|0123456789=abcdefghijklmn"
_MOST_KEPT = 1_000_000
#: Bytes of text measured at once.  Some twenty arrays of this length are needed for them.
_AT_ONCE = 1_000_000
#: Bytes of a fragment.  Shorter ones, such as common endings, would save as much with the ordinary dictionary.
_FRAGMENT_SIZES = (6, 7, 8)
#: Windows that save at least so many bytes are counted.
_LEVELS = (2, 3, 4)


def _word_counts(texts: list[str]) -> Counter:
    """In how many of the texts each word is."""
    counts: Counter = Counter()
    for text in texts:
        data, starts, ends, _ = find_words(pa.array([text]), ALPHANUMERIC)
        raw = data.tobytes()
        counts.update({raw[a:b] for a, b in zip(starts, ends)})
    return counts


def _fragments(counts: Counter) -> Counter:
    """How often each run of 6 to 8 bytes is in a word or at its border."""
    found: Counter = Counter()
    for word, n in counts.items():
        word = b" " + word + b" "
        for size in _FRAGMENT_SIZES:
            for at in range(len(word) - size + 1):
                found[word[at : at + size]] += n
    return found


def _joined(fragments: list[bytes]) -> bytes:
    """A dictionary of the fragments, the most useful last, where it is cheapest to refer to."""
    content = b""
    for fragment in fragments:
        if fragment not in content:
            content = fragment + content
        if len(content) >= DICTIONARY_BYTES:
            break
    return _FRAME + content


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionaries of the fragments typical of toxic texts and of those most frequent in ordinary ones."""
    bad, good = _fragments(_word_counts(toxic)), _fragments(_word_counts(ordinary))

    def evidence(fragment: bytes) -> float:
        """How much better two rates explain the counts than one; chance alone hardly reaches LEAST_EVIDENCE."""
        n, others = bad[fragment], good[fragment]
        common = (n + others) / (len(toxic) + len(ordinary))
        return n * math.log(n / len(toxic) / common) + (others * math.log(others / len(ordinary) / common) if others else 0)

    typical = {f: e for f, n in bad.items() if n / len(toxic) > 8 * good[f] / len(ordinary) and (e := evidence(f)) >= LEAST_EVIDENCE}
    return _joined(sorted(typical, key=lambda f: (-typical[f], f))), _joined(sorted(good, key=lambda f: (-good[f] * len(f), f))[:2000])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=13, hash_log=13, chain_log=12, search_log=4, min_match=min(_FRAGMENT_SIZES), strategy=zstandard.STRATEGY_GREEDY, target_length=64,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)


def _savings(dictionaries: tuple[bytes, bytes]) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """For slices of texts, one row per text: most bytes saved in a window, windows that reach each level (logs), all windows (log)."""
    toxic, ordinary = map(_compressor, dictionaries)
    # Sorted hashes of the words met so far and what each saves; arrays take far less memory than a dict.
    known, gains = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def gain(word: bytes) -> int:
        window = b" " + word + b" " + _FRAME
        return len(ordinary.compress(window)) - len(toxic.compress(window))

    def measure(texts: pa.Array) -> Iterator[np.ndarray]:
        nonlocal known, gains
        for rows in text_slices(texts, _AT_ONCE):
            data, starts, ends, first = find_words(texts[rows], ALPHANUMERIC)
            hashes, sample, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            if len(known) > _MOST_KEPT:
                known, gains = known[:0], gains[:0]
            new = ~np.isin(hashes, known, assume_unique=True)
            if new.any():
                raw, at = data.tobytes(), np.searchsorted(known, hashes[new])
                gains = np.insert(gains, at, [gain(raw[starts[i] : ends[i]]) for i in sample[new]])
                known = np.insert(known, at, hashes[new])
            saved = gains[np.searchsorted(known, hashes)].astype(np.float64)
            saved = np.append(saved[which], 0)
            some = np.diff(first) > 0
            features = np.zeros((len(first) - 1, len(_LEVELS) + 2))
            if some.any():
                features[some, 0] = np.maximum(np.maximum.reduceat(saved[:-1], first[:-1][some]), 0)
            for column, least in enumerate(_LEVELS, 1):
                strong = np.concatenate(([0], np.cumsum(saved >= least)))
                features[:, column] = np.log1p(strong[first[1:]] - strong[first[:-1]])
            features[:, -1] = np.log1p(np.diff(first))
            yield features

    return measure


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and intercept of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), gradient)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[tuple[bytes, bytes], np.ndarray] | None:
    """Dictionaries and weights from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    None unless texts of both labels occur.  Documents of the held-out fold are
    not used; a doc_id labelled twice counts as its higher label.
    At most ``sample_rows`` rows of each label are used: two thirds train the
    dictionaries, the rest calibrates.
    """
    labels = labels.filter("toxic in (0, 1)").filter(~held_out("doc_id", 3, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = per_label(documents, labels, "toxic", sample_rows)
    texts = {label: [t for t, x in sample if x == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 3:
        return None
    dictionaries = train_dictionaries([t for i, t in enumerate(texts[1]) if i % 3], [t for i, t in enumerate(texts[0]) if i % 3])
    rest = texts[1][::3] + texts[0][::3]
    labels = np.repeat([1.0, 0.0], [len(texts[1][::3]), len(texts[0][::3])])
    return dictionaries, _logistic(np.concatenate(list(_savings(dictionaries)(pa.array(rest)))), labels)


def score_toxicity(documents: DataFrame, model: tuple | None) -> DataFrame:
    """``documents`` with a column toxicity: the probability, by its whole text, that a row is toxic.

    Null and empty texts get the probability of a text without words.  Without a
    model every text scores 0.  Columns of ``documents`` stay as they are; one
    named toxicity is replaced.
    """
    documents = documents.drop("toxicity")
    if model is None:
        return documents.withColumn("toxicity", F.lit(0.0))
    dictionaries, weights = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _savings(dictionaries)
        for batch in batches:
            if batch.num_rows:
                features = np.concatenate(list(measure(batch.column("text"))))
                p = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
                yield batch.append_column("toxicity", pa.array(p))

    return documents.mapInArrow(score, documents.withColumn("toxicity", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from two thirds of the rows of ``labels``."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet")).select("doc_id", "text")
    model = fit_toxicity(documents, spark.read.parquet(os.path.join(source_dir, "labels.parquet")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
