"""Move a corpus from old shards to new ones with as few bytes moved as possible.

The documents of a shard are grouped into blocks.  A minimum-cost flow from the
old shards' sizes to the new shards' capacities says how many bytes go where;
staying costs nothing.  Whole blocks then realise that flow, and only shards
whose documents change are written again.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmacdm.session import new_workspace

#: Blocks of each old shard.  With them the driver holds at most shards * BLOCKS sizes.
BLOCKS = 1024
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def least_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """How much each source sends to each target so that all supply is placed at least cost.

    Sends along the cheapest path that is left, which may take back earlier
    shipments, until nothing remains.  The capacities must hold the supply.
    """
    sources, targets = range(len(supply)), range(len(capacity))
    flow = [[0] * len(capacity) for _ in sources]
    left, room = list(supply), list(capacity)
    while any(left):
        price = {("s", i): 0 for i in sources if left[i]}
        came: dict = {}
        changed = True
        while changed:  # shortest paths; taking a shipment back has negative cost
            changed = False
            for i in sources:
                for j in targets:
                    if ("s", i) in price and price["s", i] + cost[i][j] < price.get(("t", j), float("inf")):
                        price["t", j], came["t", j], changed = price["s", i] + cost[i][j], i, True
                    if flow[i][j] and ("t", j) in price and price["t", j] - cost[i][j] < price.get(("s", i), float("inf")):
                        price["s", i], came["s", i], changed = price["t", j] - cost[i][j], j, True
        end = min((j for j in targets if room[j] and ("t", j) in price), key=lambda j: price["t", j])
        path, j = [], end
        while True:
            i = came["t", j]
            path.append((i, j, 1))
            if ("s", i) not in came:
                break
            j = came["s", i]
            path.append((i, j, -1))
        amount = min([left[i], room[end], *(flow[a][b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def assign_blocks(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block (old shard, number) of the given size, for equal new capacities.

    Old shard n stays new shard n as far as there is one.  From the largest on, a
    block goes where the flow still has room for it, first of all where it is.
    Those that fit no shipment, and the smallest that move, fill the emptiest shards at the end.
    """
    by_shard = defaultdict(list)
    for (shard, number), size in blocks.items():
        by_shard[shard].append((size, number))
    old = sorted(by_shard)
    sizes = [sum(size for size, _ in by_shard[shard]) for shard in old]
    total = sum(sizes)
    capacity = [total // shards + (n < total % shards) for n in range(shards)]
    flow = least_cost_flow(sizes, capacity, [[int(o != n) for n in range(shards)] for o in old])
    filled, rest, new = [0] * shards, [], {}
    for shard, shipments in zip(old, flow):
        leaving = []
        for size, number in sorted(by_shard[shard], reverse=True):
            if shard < shards and size <= shipments[shard]:
                shipments[shard] -= size
                filled[shard] += size
                new[shard, number] = shard
            else:
                leaving.append((size, shard, number))
        if shard < shards:
            shipments[shard] = 0
        sent = max(0, len(leaving) - shards)
        for size, _, number in leaving[:sent]:
            n = max(range(shards), key=shipments.__getitem__)
            if size <= shipments[n]:
                shipments[n] -= size
                filled[n] += size
                new[shard, number] = n
            else:
                rest.append((size, shard, number))
        rest += leaving[sent:]
    emptiest = [(used - capacity[n], n) for n, used in enumerate(filled)]
    heapq.heapify(emptiest)
    for size, shard, number in sorted(rest, reverse=True):
        level, n = emptiest[0]
        new[shard, number] = n
        heapq.heapreplace(emptiest, (level + size, n))
    return new


def reshard(documents: DataFrame, old_shard: F.Column, shards: int) -> tuple[DataFrame, set[int]]:
    """``documents`` with shard and slot: new shards 0 to ``shards`` - 1 of nearly equal bytes; and the shards that change.

    ``old_shard`` says where a row of ``documents`` (doc_id, text) is now.  A row
    counts the UTF-8 bytes of its text, none for null, and ``ROW_BYTES``.  Blocks
    are made by a hash of doc_id and text, so a frequent text does not gather in
    one.  Slots number a shard's rows from 0 without gaps; repeated rows each have
    their own, and an empty table stays empty.  Also returned are old_shard and
    size; columns of these four names are replaced, others stay.
    """
    rows = documents.drop("shard", "slot", "size").withColumns({
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint"), "old_shard": old_shard.cast("int"),
        "_block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int"),
    })
    found = rows.groupBy("old_shard", "_block").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    new = assign_blocks({(b["old_shard"], b["_block"]): b["size"] for b in found}, shards) if found else {}
    first, moves = [0] * shards, []
    for b in sorted(found):
        shard = new[b["old_shard"], b["_block"]]
        moves.append((b["old_shard"], b["_block"], shard, first[shard]))
        first[shard] += b["rows"]
    moves = documents.sparkSession.createDataFrame(moves, "old_shard int, _block int, shard int, _before bigint")
    within = F.row_number().over(Window.partitionBy("old_shard", "_block").orderBy("doc_id", "size", F.xxhash64("text")))
    # At most shards * BLOCKS rows of four numbers, whatever the number of documents.
    placed = rows.withColumn("_within", within).join(F.broadcast(moves), ["old_shard", "_block"])
    changed = {end for (old, _), shard in new.items() if old != shard for end in (old, shard) if end < shards}
    return placed.withColumn("slot", F.col("_before") + F.col("_within") - 1).drop("_block", "_before", "_within"), changed


def write_shards(placed: DataFrame, changed: set[int], shards: int, path: str) -> DataFrame:
    """Write the ``changed`` shards anew below ``path``, in folders named by shard; returns all rows of the new layout.

    ``placed`` and ``changed`` come from :func:`reshard`.  Rows of other shards are
    not written again.
    """
    unchanged = len(changed) < shards
    schema, renewed = placed.schema, F.col("shard").isin(changed)
    placed.filter(renewed).write.partitionBy("shard").parquet(path)
    rows = placed.sparkSession.read.schema(schema).parquet(path).select(placed.columns)
    return rows.unionByName(placed.filter(~renewed)) if unchanged else rows


def resharded_documents(spark: SparkSession, source_dir: str, old: int = 16, shards: int = 24) -> DataFrame:
    """All ``documents`` moved from ``old`` shards, by a hash of doc_id, to ``shards`` of equal bytes."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet")).select("doc_id", "text")
    placed, changed = reshard(documents, F.pmod(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.lit(old)), shards)
    rows = write_shards(placed, changed, shards, new_workspace(spark, "shards"))
    return rows.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
