"""Pack tokenized documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmacdm.llm.store import stored
from pharmacdm.llm.tokens import TextTokenizer
from pharmacdm.llm.words import text_slices

#: Tokens in a sequence.
LENGTH = 1024
#: Token id that ends a document.
END = 2


def _pieces(tokenizer_path: str, length: int, end: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextTokenizer(tokenizer_path)
        task, seen = TaskContext.get().partitionId(), Counter()
        slices = (batch.slice(part.start, part.stop - part.start) for batch in batches for part in text_slices(batch.column(1)))
        for batch in slices:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                start, stop = 0, len(ids) % length or min(length, len(ids))
                for piece in range(-(-len(ids) // length)):
                    own = ids[start:stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own, seen[stop - start]))
                    seen[stop - start] += 1
                    start, stop = stop, stop + length
            if rows:
                doc_id, piece, first, size, digest, own, nth = zip(*rows)
                ends = np.cumsum((0, *size), dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_id, pa.int64()), "piece": pa.array(piece, pa.int32()), "start": pa.array(first, pa.int64()),
                    "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(digest, pa.int64()),
                    "ids": pa.ListArray.from_arrays(ends, np.concatenate(own).view("<i4")),
                    "task": pa.array(np.full(len(rows), task, np.int32)), "nth": pa.array(nth, pa.int64()),
                })

    return cut


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """The token ids of each document (doc_id, text), cut into pieces of at most ``length``.

    A document's ids are those of its text and then ``end``; a null text is
    empty.  Only a document longer than ``length`` is cut, into full pieces but
    for the first.  Returns doc_id, piece (from 0), start, length, ids_crc32 (of
    the ids as little-endian unsigned 32-bit numbers), ids, the task that cut the piece
    and nth, the pieces of this length that the task cut before it.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(
        _pieces(tokenizer_path, length, end), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>, task int, nth bigint"
    )


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, at most as many of each as there are, that fill ``room`` best.

    Bit n of ``reach`` says whether some of the lengths so far sum to n.  Longer
    lengths come first and are taken rather than shorter ones, which fit later
    gaps more easily.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for size in sorted(counts, reverse=True):
        left, times = min(counts[size], room // size), 1
        while left > 0:
            times = min(times, left)
            steps.append((size, times, reach))
            reach |= (reach << (size * times)) & mask
            left, times = left - times, times * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for size, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[size] = chosen.get(size, 0) + times
            total -= size * times
    return chosen


def plan_sequences(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences one by one with least slack; returns how many times to use each filling.

    ``counts`` has the number of pieces of each length.  Each sequence starts
    with the longest piece left and gets the set of lengths that leaves the
    least room.  The same filling is used again as long as its pieces last, so
    the work depends on the number of lengths, not of pieces.
    """
    counts, plan = dict(counts), []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        filling = _fullest({k: n for k, n in counts.items() if n and k <= length - longest}, length - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in filling.items())
        plan.append((times, filling))
        counts = {k: left for k, n in counts.items() if (left := n - times * filling.get(k, 0))}
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> Callable:
    """Gives the pieces of each length, by their number, the places that the plan has for that length."""
    rows, taken, sequence = [(0, 0, 1, 0)], {}, 0
    for times, filling in plan:
        offset = 0
        for size, each in sorted(filling.items(), reverse=True):
            rows.append(((size << 40) + taken.get(size, 0), sequence, each, offset))
            taken[size] = taken.get(size, 0) + times * each
            offset += size * each
        sequence += times
    first, sequences, each, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T.copy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            key = (size << 40) + number
            row = np.searchsorted(first, key, side="right") - 1
            turn, seat = np.divmod(key - first[row], each[row])
            yield batch.drop_columns(["number"]).append_column("sequence_id", pa.array(sequences[row] + turn)).append_column("offset", pa.array(offsets[row] + seat * size))

    return place


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Replace task and nth of :func:`token_pieces` by sequence_id and offset.

    A piece of ``length`` tokens is a sequence by itself.  Only the number of shorter pieces of
    each length, less than ``length`` numbers, goes to the driver.  A piece's number
    among those of its length follows from its number in its task and
    the counts of earlier tasks, so the ids do not move for it.
    """
    pieces = stored(pieces, "pieces")
    counts = stored(pieces.filter(F.col("length") < length).groupBy("length", "task").agg(F.count("*").alias("pieces")), "counts")
    plan = plan_sequences({r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}, length)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = stored(counts.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier")), "earlier")
    kept = [name for name in pieces.columns if name not in ("task", "nth")]
    numbered = pieces.filter(F.col("length") < length).join(earlier, ["length", "task"]).select(*kept, (F.col("earlier") + F.col("nth")).alias("number"))
    kinds = [f"{n} {t}" for n, t in pieces.select(*kept).dtypes]
    shared = numbered.mapInArrow(_places(plan), ", ".join([*kinds, "sequence_id bigint", "offset bigint"]))
    own_id = F.lit(sum(times for times, _ in plan)) + F.shiftleft(F.col("task").cast("bigint"), 40) + F.col("nth")
    alone = pieces.filter(F.col("length") == length).select(*kept, own_id.alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return shared.unionByName(alone)


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and give every piece a place in a sequence.

    Returns doc_id, piece, start, length, ids_crc32 and ids as :func:`token_pieces` does, sequence_id and offset, the
    piece's first place in its sequence.  The places of a sequence are filled
    from 0 without gaps.  Repeated rows are packed each; an empty table gives no
    rows.  ``tokenizer_path`` defaults to byte_bpe_50k.json in TOKENIZER_DIR.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(documents, tokenizer_path, length, end), length)


def training_sequences(packed: DataFrame, length: int = LENGTH) -> DataFrame:
    """The sequences that the pieces of :func:`pack_documents` make up.

    Returns sequence_id, ids (all token ids in order) and pieces: offset, doc_id,
    piece, start and length of what stands in the sequence.  Pieces of ``length``
    tokens fill a sequence and stay where they are.
    """
    place = ["offset", "doc_id", "piece", "start", "length"]
    alone = packed.filter(F.col("length") == length).select("sequence_id", "ids", F.array(F.struct(*place)).alias("pieces"))
    parts = F.array_sort(F.collect_list(F.struct(*place, "ids"))).alias("parts")
    pieces = F.transform("parts", lambda part: F.struct(*(part[name].alias(name) for name in place)))
    shared = packed.filter(F.col("length") < length).groupBy("sequence_id").agg(parts)
    return shared.select("sequence_id", F.flatten("parts.ids").alias("ids"), pieces.alias("pieces")).unionByName(alone)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch.column("ids")]
        yield batch.append_column("ids_crc32", pa.array(digests, pa.int64()))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """The pieces in :func:`training_sequences`, with the columns of :func:`pack_documents` taken from the ids of the sequences."""
    cut = F.transform("pieces", lambda piece: F.struct(piece.alias("place"), F.slice("ids", (piece["offset"] + 1).cast("int"), piece["length"].cast("int")).alias("ids")))
    pieces = sequences.select("sequence_id", F.inline(cut)).select("sequence_id", "place.*", "ids")
    schema = ", ".join([*(f"{n} {t}" for n, t in pieces.dtypes), "ids_crc32 bigint"])
    return pieces.mapInArrow(_digests, schema).select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places and digests of all ``documents`` in stored sequences of 1024 tokens."""
    packed = pack_documents(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
    return sequence_pieces(stored(training_sequences(packed), "sequences")).drop("ids")
