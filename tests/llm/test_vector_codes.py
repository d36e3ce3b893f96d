"""Vector codes against a plain version that tries every entry."""

import math
import random

from pharmacdm.llm.vector_codes import compress_vectors, vector_codes


def _plain(rows, parts, entries, rounds):
    vectors = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(vectors[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in vectors]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [(nearest(v[p], book)[1], v[p]) for _, v in cut]
            for n in range(len(book)):
                own = [part for index, part in chosen if index == n]
                if own:
                    book[n] = [sum(column) // len(own) for column in zip(*own)]
    coded = []
    for i, v in cut:
        found = [nearest(v[p], book) for p, book in enumerate(books)]
        coded.append((i, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)))
    return sorted(coded), books


def test_codes_equal_a_plain_version(spark):
    rng = random.Random(2)
    # Few different values, so that sums and distances tie.
    rows = [(i, [rng.choice((-0.5, -0.0001, 0.0, 0.25, 0.3)) for _ in range(8)]) for i in range(300)]
    rows += [(7, rows[7][1]), (300, rows[0][1])]
    bad = [(400, None), (401, [float("nan")] * 8), (402, [float("inf")] + [0.0] * 7), (-5, [None] * 8), (403, [])]
    table = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows + bad], "vec_id bigint, embedding array<double>, label int, code string")
    coded, books = compress_vectors(table.repartition(5), parts=4, entries=6, rounds=3)
    expected, plain_books = _plain(rows, 4, 6, 3)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == expected
    assert books.tolist() == plain_books


def test_few_vectors_and_empty_table(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    coded, books = compress_vectors(spark.createDataFrame([(3, [1.0] * 8, None)], schema))
    assert [tuple(r) for r in coded.collect()] == [(3, None, "00" * 8, 0)] and books.shape == (8, 1, 1)
    assert compress_vectors(spark.createDataFrame([], schema))[0].count() == 0


def test_errors_add_up_by_label(spark, workdir):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(16)], i % 4 or None) for i in range(200)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    found = {r.vec_id: r for r in vector_codes(spark, workdir).collect()}
    label = {i: name for i, _, name in rows}
    assert len(found) == 200 and len({r.codebooks_sha256 for r in found.values()}) == 1
    for i, row in found.items():
        assert row.label_error == sum(r.error for j, r in found.items() if label[j] == label[i])
