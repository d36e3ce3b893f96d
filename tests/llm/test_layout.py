"""Packing, resharding and embedding links on small rows."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pharmacdm.llm.embedding_duplicates import link_embeddings
from corpus_pipeline import pack_sequences
from pharmacdm.llm.packing import pack_documents, plan_sequences, training_sequences
from pharmacdm.llm.resharding import assign_blocks, least_cost_flow, reshard, write_shards
from pharmacdm.llm.tokens import TextTokenizer


def _first_fit(counts, room):
    """Sequences needed when each piece, from the longest on, goes to the first that has room."""
    bins = []
    for size in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        at = next((i for i, used in enumerate(bins) if used + size <= room), len(bins))
        bins[at : at + 1] = [size + (bins[at] if at < len(bins) else 0)]
    return len(bins)


def test_plan_places_every_piece_tightly():
    rng = random.Random(1)
    counts = {n: rng.randrange(1, 9) for n in rng.sample(range(1, 101), 60)}
    plan = plan_sequences(counts, 100)
    used = {n: sum(times * filling.get(n, 0) for times, filling in plan) for n in counts}
    assert used == counts and all(sum(n * k for n, k in filling.items()) <= 100 for _, filling in plan)
    assert sum(times for times, _ in plan) <= _first_fit(counts, 100)


def test_packed_ids_are_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "it's  a b\n\nc\té, don't 12'3", "word one two " * 900, "日本 語 テ。", " x  y ", "x  y <|endoftext|>", "<|endoftext|><|endoftext|> a  <|endoftext|>\nb"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path, length=64).collect()
    for doc_id, text in enumerate(texts):
        ids = [i for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece) for i in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for before, after in zip([(None, 0, 0), *places], places):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0) and after[1] + after[2] <= 64


def test_memory_does_not_grow_with_the_batch():
    tokenizer = TextTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def peak(texts: int) -> int:
        batch = pa.array(["some words, again and again " * 1000] * texts)
        tracemalloc.start()
        assert sum(1 for _ in tokenizer.encode(batch)) == texts
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(280) < 2 * peak(35)


def test_stored_sequences_hold_all_ids(spark):
    docs = spark.createDataFrame([(i, "one two three " * i) for i in range(40)], "doc_id bigint, text string")
    returned = pack_sequences(spark, docs, "").collect()
    expected = {(r.doc_id, r.piece): (r.ids, r.ids_crc32, r.length) for r in pack_documents(docs).collect()}
    assert {(r.doc_id, r.piece): (r.ids, r.ids_crc32, r.length) for r in returned} == expected
    sequences = {r.sequence_id: r.ids for r in training_sequences(pack_documents(docs)).collect()}
    assert sum(map(len, sequences.values())) == sum(len(r.ids) for r in returned) and max(map(len, sequences.values())) <= 1024
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in returned)


def test_flow_moves_no_more_than_needed():
    flow = least_cost_flow([10, 2, 6], [5, 5, 8], [[0, 1, 1], [1, 0, 1], [1, 1, 0]])
    assert [sum(row) for row in flow] == [10, 2, 6] and [flow[i][i] for i in range(3)] == [5, 2, 6]


def test_blocks_follow_the_flow():
    rng = random.Random(3)
    blocks = {(shard, n): rng.randrange(1, 2000) for shard in range(4) for n in range(60 + 200 * shard)}
    new = assign_blocks(blocks, 6)
    sizes = [sum(size for (shard, _), size in blocks.items() if shard == old) for old in range(4)]
    total = sum(sizes)
    flow = least_cost_flow(sizes, [total // 6 + (n < total % 6) for n in range(6)], [[int(o != n) for n in range(6)] for o in range(4)])
    sent = [[sum(size for (shard, n), size in blocks.items() if shard == old and new[shard, n] == to) for to in range(6)] for old in range(4)]
    assert all(abs(sent[old][to] - flow[old][to]) < 6000 for old in range(4) for to in range(6))
    filled = [sum(column) for column in zip(*sent)]
    assert max(filled) - min(filled) < 200 and set(new) == set(blocks)


def test_written_shards_hold_every_row(spark, workdir):
    rows = [(i % 50, "same" if i % 3 else "x" * i, i) for i in range(300)] + [(None, None, 300), (None, None, 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, before int").withColumn("within", F.lit("w"))
    placed, changed = reshard(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 3, 5)
    written = write_shards(placed, changed, 5, f"{workdir}/shards")
    assert sorted(written.select("doc_id", "text", "before", "within").collect(), key=str) == sorted(docs.collect(), key=str)
    slots = sorted((r.shard, r.slot) for r in written.collect())
    assert slots == [(shard, slot) for shard in range(5) for slot in range(sum(s == shard for s, _ in slots))]


def test_reshard_is_even_and_gapless(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("é"), (F.col("id") % 50).cast("int"))).alias("text"))
    placed, changed = reshard(docs, F.col("doc_id") % 4, 6)
    rows = placed.collect()
    sizes = [sum(r.size for r in rows if r.shard == n) for n in range(6)]
    assert len(rows) == 3000 and max(sizes) - min(sizes) <= 200 and changed == set(range(6))
    for n in range(6):
        own = [r.slot for r in rows if r.shard == n]
        assert sorted(own) == list(range(len(own)))
    assert reshard(docs.limit(0), F.lit(0), 6)[0].count() == 0


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(20, 16))
    vectors = [(base[i % 20] + rng.normal(scale=0.12, size=16)).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, vectors[0], None), (204, [float("nan")] * 16, 1)]
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, _ in rows[:201]}
    expected = {i: sum(j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98 for j in unit) for i in unit}
    assert sum(expected.values()) > 100
    assert sum(found[i].n_links for i in unit) >= 0.95 * sum(expected.values()) and all(found[i].n_links <= expected[i] for i in unit)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(201, 205))
