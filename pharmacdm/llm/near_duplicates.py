"""Near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.components import connected_components
from pharmacdm.llm.store import stored
from pharmacdm.llm.words import NON_SPACE, hash_shingles, hash_words, mix, text_slices

#: Words per shingle.
WIDTH = 5
#: Two texts link when 100 * shared shingles >= SIMILARITY * all shingles of both.
SIMILARITY = 75
#: Shingles of a text (those with the smallest hashes) under which it is looked up.  Two texts
#: at the similarity limit share none of them with a chance of about 0.25 ** 16.
ANCHORS = 16
#: Texts of a tile that one task compares with as many others.  A common anchor, such as a licence
#: line, has larger tiles; they are cut into a grid of such cells.
CELL = 2048
#: Leaders of its tiles that a text is compared with before all others.  Each anchor has another
#: leader, so that a large group of copies comes together even if many of its pairs do not link.
LEADERS = 8
_WORDS = 8  # of the bitmap, 64 bits each

_BITS = ", ".join(f"b{i} bigint" for i in range(_WORDS))


def _text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, sorted."""
    for rows in text_slices(texts):
        shingles, first = hash_shingles(*hash_words(texts[rows], NON_SPACE), WIDTH)
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(shingles[low:high])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """At least two bits for each shingle, each the parity of the shingles that fall on it.

    A shingle that only one of two texts has flips one bit, so the differing bits
    are never more than the differing shingles.  The number of bits is a power of two.
    """
    size = max(64 * _WORDS, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64 * _WORDS
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same shingles have in fewer words."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, anchors, bitmaps = [], [], [], []
        for shingles in _text_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(int(mix(shingles * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None)
            anchors.append(shingles[:ANCHORS].view(np.int64))
            bitmaps.append(_bitmap(shingles))
        if not sizes:
            continue
        table = np.array([_folded(bitmap, _WORDS) for bitmap in bitmaps])
        offsets = np.concatenate(([0], np.cumsum([len(a) for a in anchors]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(anchors))]
            + [pa.array(table[:, i]) for i in range(_WORDS)]
            + [pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())],
            names=["doc_id", "n", "key", "anchors", *(f"b{i}" for i in range(_WORDS)), "bitmap"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sets = [], []
        for shingles in _text_sets(batch.column(0)):
            keys.append(int(mix(shingles * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64).astype(np.int64)))
            sets.append(shingles.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["key", "shingles"])


def _overlap_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose whole bitmaps prove that they overlap too little."""
    for batch in batches:
        total = batch.column("m").to_numpy() + batch.column("n").to_numpy()
        differing = np.empty(len(total), np.int64)
        for row, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            words = min(len(x), len(y))
            differing[row] = np.bitwise_count(_folded(x, words) ^ _folded(y, words)).sum()
        # Twice the shared shingles are at most total - differing.
        keep = 100 * (total - differing) >= SIMILARITY * (total + differing)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _check_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sorted shingle arrays overlap enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b: set keys) whose shingle sets are similar enough, by their whole texts.

    Bitmaps in proportion to the texts come first, as they take a thirtieth of the room of the shingles.
    """
    bitmaps = sets.select("key", "n", "bitmap")
    pairs = (
        pairs.join(bitmaps.select(F.col("key").alias("a"), F.col("n").alias("m"), F.col("bitmap").alias("x")), "a")
        .join(bitmaps.select(F.col("key").alias("b"), "n", F.col("bitmap").alias("y")), "b")
        .select("a", "b", "m", "n", "x", "y")
    )
    pairs = stored(pairs.mapInArrow(_overlap_possible, "a bigint, b bigint"), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(sets.select("key", "doc_id"), "key").select("doc_id").distinct()
    arrays = docs.join(needed, "doc_id").select("text").mapInArrow(_shingle_sets, "key bigint, shingles binary").dropDuplicates(["key"])
    arrays = stored(arrays, "shingles")
    return (
        pairs.join(arrays.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(arrays.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_check_overlap, "a bigint, b bigint")
    )


def _similar_enough(x: str, y: str) -> F.Column:
    """False only if sizes or bitmaps prove that two sets overlap too little."""
    total = F.col(f"{x}.n") + F.col(f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.b{i}").bitwiseXOR(F.col(f"{y}.b{i}"))) for i in range(1, _WORDS)), F.bit_count(F.col(f"{x}.b0").bitwiseXOR(F.col(f"{y}.b0"))))
    most_shared = (total - differing) / 2
    return (100 * F.least(f"{x}.n", f"{y}.n") >= SIMILARITY * F.greatest(f"{x}.n", f"{y}.n")) & (100 * most_shared >= SIMILARITY * (total - most_shared))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text) the group of near duplicates it belongs to.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links.  Words are what stands between ASCII white space, A-Z lower-cased.
    Texts without words have no shingles and link with nothing; rows without a
    doc_id take part but never name a group.  Repeated rows are kept.

    Equal shingle sets are one node.  Each node is looked up under its anchors,
    in tiles of one anchor and one band of set sizes.  First every node is
    compared with a few leaders of its tiles, which joins groups of copies
    without listing all their pairs; then all pairs of a tile that are still in
    different groups are tried, those of a large tile by many tasks.  Set sizes and
    bitmaps rule out most pairs, the rest are settled by intersecting the sorted
    shingle arrays.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_signatures, f"doc_id bigint, n bigint, key bigint, anchors array<bigint>, {_BITS}, bitmap binary"), "signatures")
    bits = [f"b{i}" for i in range(_WORDS)]
    sets = rows.filter("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", "anchors", *bits, "bitmap"))
    )
    sets = stored(sets, "sets")

    every = sets.select("key", "n", F.explode("anchors").alias("anchor"))
    shared = every.groupBy("anchor").agg(F.count("*").alias("texts")).filter("texts > 1")
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / SIMILARITY))).cast("int")
    side = F.ceil(F.col("texts") / CELL).cast("int")
    tiles = stored(every.join(shared, "anchor").select("key", "n", "anchor", band.alias("band"), side.alias("side")), "tiles")

    slim = sets.select("key", "n", *bits)

    def with_bits(pairs: DataFrame) -> DataFrame:
        return pairs.join(slim.select(F.col("key").alias("a"), F.struct("n", *bits).alias("x")), "a").join(
            slim.select(F.col("key").alias("b"), F.struct("n", *bits).alias("y")), "b"
        )

    members = tiles.select("key", "anchor", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    leaders = members.groupBy("anchor", "band").agg(F.min_by("key", F.xxhash64("key", "anchor")).alias("a"))
    led = members.join(leaders, ["anchor", "band"]).filter("a <> key").select("a", F.col("key").alias("b")).distinct()
    some = F.slice(F.array_sort(F.collect_list(F.struct(F.xxhash64("a", "b").alias("rank"), "a"))), 1, LEADERS)
    led = with_bits(led).filter(_similar_enough("x", "y")).groupBy("b").agg(some.alias("leaders")).select(F.explode("leaders.a").alias("a"), "b")
    groups = stored(connected_components(_linked(led, docs, sets)).withColumnRenamed("node", "key"), "groups")

    labelled = tiles.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    # An anchor whose texts are all in one group has nothing left to find.
    mixed = labelled.groupBy("anchor").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("anchor")
    places = F.collect_list(F.struct("anchor", "side")).alias("places")
    searching = labelled.join(mixed, "anchor").groupBy("key", "component", "n", "band").agg(places).join(slim.drop("n"), "key")
    row = F.struct("key", "component", "n", F.col("places.anchor").alias("anchors"), *bits)
    open_tiles = stored(searching.select(F.inline("places"), "band", row.alias("x")), "tiles")
    # In the grid of a tile each text has one row and one column, so every two texts meet in one cell.
    own_line, across = F.pmod(F.xxhash64("x.key", "anchor"), "side").cast("int"), F.sequence(F.lit(0), F.col("side") - 1)
    upper = open_tiles.select("anchor", "band", "x", own_line.alias("row"), F.explode(across).alias("column"))
    lower = open_tiles.select("anchor", "band", "x", F.explode(across).alias("row"), own_line.alias("column"))
    lower = lower.select("anchor", "row", "column", F.explode(F.array("band", F.col("band") + 1)).alias("band"), F.col("band").alias("own"), F.col("x").alias("y"))
    # Two texts meet under each anchor they share; the smallest of these alone reports them.
    reports = F.col("anchor") == F.array_min(F.array_intersect("x.anchors", "y.anchors"))
    rest = (
        upper.join(lower, ["anchor", "band", "row", "column"])
        .filter((F.col("x.component") != F.col("y.component")) & ((F.col("own") < F.col("band")) | (F.col("x.key") < F.col("y.key"))) & _similar_enough("x", "y") & reports)
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
    )
    found = _linked(rest, docs, sets)
    for end in ("a", "b"):
        own = groups.select(F.col("key").alias(end), F.col("component").alias(f"{end}_group"))
        found = found.join(own, end, "left").withColumn(end, F.coalesce(f"{end}_group", end)).drop(f"{end}_group")
    merged = connected_components(found).select(F.col("node").alias("group"), F.col("component").alias("merged"))
    merged = (
        sets.select("key").join(groups, "key", "left").withColumn("group", F.coalesce("component", "key"))
        .join(merged, "group", "left").select("key", F.coalesce("merged", "group").alias("component"))
    )

    named = sets.select("key", "doc_id").join(merged, "key")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("key", "component_id")
    return rows.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
