"""A positional inverted index over documents, and the search for benchmark passages in it.

The index consists of segments of about a megabyte of text each.  A segment
holds, for every word in it, the sorted positions where the word stands.  A
phrase is found by intersecting the position lists of its words, each shifted by
the word's place in the phrase, from the rarest word of the segment on; most
phrases end at a word that the segment does not have.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.store import stored
from pharmacdm.llm.words import ALPHANUMERIC, hash_words, text_slices

#: Consecutive words of a benchmark item that count as a leak when a document has them.
WINDOW = 10
#: Bytes of text in a segment; a longer document gets one of its own.
SEGMENT_BYTES = 1_000_000
#: Bytes of search texts held in memory at once; more are searched for in several passes.
BLOCK_BYTES = 16_000_000

_SEGMENT = "segment bigint, doc_ids array<bigint>, n_words array<bigint>, terms binary, starts binary, positions binary"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in text_slices(batch.column(1), SEGMENT_BYTES):
            hashes, first = hash_words(batch.column(1)[rows], ALPHANUMERIC)
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            ordered = hashes[order]
            starts = np.flatnonzero(np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1])))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    pa.array([batch.column(0)[rows].to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(first)], pa.list_(pa.int64())),
                    pa.array([ordered[starts].tobytes()], pa.binary()),
                    pa.array([np.append(starts, len(ordered)).astype(np.int32).tobytes()], pa.binary()),
                    pa.array([order.tobytes()], pa.binary()),
                ],
                names=["segment", "doc_ids", "n_words", "terms", "starts", "positions"],
            )
            number += 1


def build_index(documents: DataFrame) -> DataFrame:
    """The index segments of ``documents`` (doc_id, text), stored; null texts have no words."""
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return stored(docs.mapInArrow(_segments, _SEGMENT), "postings")


def indexed_documents(index: DataFrame) -> DataFrame:
    """One row per indexed document: segment, row (its place there), doc_id, n_words."""
    return index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc")).select(
        "segment", "row", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words")
    )


def _nearest(sorted_positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How far each wanted position is from the next position in the list."""
    after = np.searchsorted(sorted_positions, wanted)
    right = np.abs(sorted_positions[np.minimum(after, len(sorted_positions) - 1)] - wanted)
    left = np.abs(wanted - sorted_positions[np.maximum(after - 1, 0)])
    return np.minimum(left, right)


def _merged(starts: np.ndarray, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted intervals of the given starts and length, joined where they overlap or touch."""
    ends = np.maximum.accumulate(starts + length)
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def _search(items: list[tuple[int | None, str | None]], window: int, slack: int) -> Callable:
    hashes, first = hash_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, counts, terms, starts, positions in zip(*(batch.column(c) for c in ("segment", "n_words", "terms", "starts", "positions"))):
                terms = np.frombuffer(terms.as_buffer(), np.uint64)
                if not len(terms):
                    continue
                starts = np.frombuffer(starts.as_buffer(), np.int32)
                positions = np.frombuffer(positions.as_buffer(), np.int32)
                docs = np.concatenate(([0], np.cumsum(counts.values.to_numpy())))
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                missing = np.concatenate(([0], np.cumsum(terms[at] != hashes)))
                found = []
                for number in range(len(items)):
                    low, high = int(first[number]), int(first[number + 1])
                    size = min(window, high - low)
                    if not size:
                        continue
                    hits = []
                    begins = np.arange(low, high - size + 1)
                    for begin in begins[missing[begins] == missing[begins + size]]:
                        words = at[begin : begin + size]
                        rarest = np.argsort(starts[words + 1] - starts[words])
                        places = positions[starts[words[rarest[0]]] : starts[words[rarest[0]] + 1]] - rarest[0]
                        for place in rarest[1:]:
                            if not len(places):
                                break
                            others = positions[starts[words[place]] : starts[words[place] + 1]]
                            places = places[_nearest(others, places + place) <= slack]
                        places = places[places >= 0]
                        row = np.searchsorted(docs, places, side="right") - 1
                        hits.append(places[places + size <= docs[row + 1]])
                    hits = np.sort(np.concatenate(hits)) if hits else np.zeros(0, np.int32)
                    if len(hits):
                        # Passages of neighbouring documents may touch in the segment but belong apart.
                        row = np.searchsorted(docs, hits, side="right") - 1
                        for one in np.unique(row):
                            for begin, end in zip(*_merged(hits[row == one], size)):
                                found.append((segment.as_py(), int(one), items[number][0], int(begin - docs[one]), int(end - docs[one])))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["segment", "row", "item_id", "first", "last"])

    return search


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where passages of ``items`` (item_id, text) stand in the indexed documents.

    A passage is ``window`` consecutive words of an item, or all words of an item
    that has fewer.  With ``slack`` 0 its words must follow each other exactly;
    otherwise each word may stand up to ``slack`` words from its place, in any
    order (a proximity match).  Returns segment, row, item_id and the stretch of
    words covered, from first up to but not including last; overlapping passages
    of one item are one stretch.  All items are searched for, in as many passes
    as keep the items of a pass within ``BLOCK_BYTES``.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    passes = [
        index.select("segment", "n_words", "terms", "starts", "positions").mapInArrow(
            _search([tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()], window, slack),
            "segment bigint, row int, item_id bigint, first bigint, last bigint",
        )
        for block in range(blocks)
    ]
    matches = passes[0]
    for other in passes[1:]:
        matches = matches.unionByName(other)
    return matches


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns one row per row of ``documents`` (doc_id, text): n_words; n_hit, its
    words inside any passage of an item; n_items; items_sha256, the SHA-256 of
    the ids of those items, sorted as text and joined by commas; contaminated.
    Null and empty texts have no words and are clean.  A passage of an item
    without id marks words but is not counted among the items.
    """
    index = build_index(documents)
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "last"))),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda a, r: F.struct(F.greatest(a.end, r.last).alias("end"), (a.words + F.greatest(F.lit(0), r.last - F.greatest(a.end, r.first))).alias("words")),
        lambda a: a.words,
    )
    hits = find_passages(index, items).groupBy("segment", "row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return indexed_documents(index).join(hits, ["segment", "row"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` items in the ``documents`` table."""
    return contamination_report(
        spark.read.parquet(os.path.join(source_dir, "documents.parquet")), spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))
    )
